"""Sections made from laboratory and imaging orders and their results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, bool_or, coalesce, col, lit, when

from chartspark.functions.clinical import is_abnormal_result, is_kind
from chartspark.functions.lists import collect_sorted_list
from chartspark.functions.text import (
    render_template,
    is_not_blank,
    equals_ignore_case,
    concat_parts,
)
from chartspark.operators.charts import Charts
from chartspark.operators.exams import (
    ORDER_ITEM_KEYS,
    rename_to_order_key,
    build_imaging_reports,
)
from chartspark.operators.sections.style import KEEPS_MRN, Style
from chartspark.operators.skew import join_aggregate

# Laboratory rows that agree on all of these are one order listed more than once.
_LAB_ORDER_COLUMNS = (
    "mrn",
    "visit_id",
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "paramedic_name",
    "item_name",
    "item_id",
)
_DISPLAY_ORDER = ("item_display_order", "fraction_display_order")


def laboratory(charts: Charts, style: Style) -> DataFrame:
    """One section per ordered item, with its results in display order.

    Also gives ``item_id`` and ``brief_text``, which cost nothing unless they are selected.
    """
    orders = (
        charts.orders().where(is_kind("lab")).select(*_LAB_ORDER_COLUMNS).distinct()
    )
    exams = join_aggregate(
        orders, _aggregate_lab_results(charts.lab_results(), style), ORDER_ITEM_KEYS
    )
    brief = render_template(style.wording.exam, lines=col("brief_lines"))
    return exams.select(
        *_order_columns("Laboratory"),
        (brief if style.profile.brief else render_template(style.wording.exam)).alias(
            "section_text"
        ),
        coalesce("is_abnormal", lit(False)).alias("is_abnormal"),
        "item_id",
        brief.alias("brief_text"),
    )


def imaging(charts: Charts, style: Style) -> DataFrame:
    """One section per ordered item, with its reports; a null report keeps its separator."""
    reports = collect_sorted_list(coalesce("test_result", lit("")))
    listed = (
        build_imaging_reports(charts.lines(), charts.imaging_headers())
        .groupBy(*ORDER_ITEM_KEYS)
        .agg(array_join(reports, style.wording.line_separator).alias("lines"))
    )
    exams = join_aggregate(
        charts.orders().where(is_kind("imaging")), listed, ORDER_ITEM_KEYS
    )
    return exams.select(
        *_order_columns("Imaging"),
        render_template(style.wording.exam).alias("section_text"),
    )


def _aggregate_lab_results(results: DataFrame, style: Style) -> DataFrame:
    """Both wordings and the abnormal flag of each ordered item, from one pass over the results."""
    wording = style.wording
    flagged = is_abnormal_result(style.codes)
    is_numeric = equals_ignore_case(
        "gc_lab_test_result_type", style.codes.numeric_result
    )
    value = coalesce("text_value", col("metric_result_value").cast("string"))
    normal_range = (
        when(is_not_blank("reference_range"), col("reference_range"))
        .when(is_numeric, render_template(wording.lab_numeric_range))
        .otherwise(col("text_normal_value"))
    )
    flag = when(flagged, render_template(wording.lab_flag))
    brief = concat_parts(render_template(wording.lab_result, value=value), flag)
    full = concat_parts(
        brief, render_template(wording.lab_reference, range=normal_range)
    )

    def listed(line: str) -> Column:
        return array_join(
            collect_sorted_list(line, *_DISPLAY_ORDER), wording.line_separator
        )

    return (
        rename_to_order_key(results)
        .withColumns({"line": full, "brief_line": brief, "flagged": flagged})
        .groupBy(*ORDER_ITEM_KEYS)
        .agg(
            listed("line").alias("lines"),
            listed("brief_line").alias("brief_lines"),
            bool_or("flagged").alias("is_abnormal"),
        )
    )


def _order_columns(section_type: str) -> list[Column | str]:
    return [
        "mrn",
        lit(True).alias(KEEPS_MRN),
        "visit_id",
        lit(section_type).alias("section_type"),
        col("transaction_id").cast("string").alias("source_id"),
        col("transaction_date").cast("string").alias("section_date"),
        col("transaction_time").alias("section_time"),
        col("paramedic_name").alias("author_name"),
    ]
