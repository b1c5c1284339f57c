"""Filter any table, or evaluate a set of named filters against it in a single scan.

The saved filters below demonstrate each feature of the filter DSL; pass your own to override them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chartspark.operators.filters import (
    Filter,
    all_of,
    any_of,
    condition,
    filter_rows,
    label_matches,
    raw,
)
from chartspark.sources.hospital import Hospital, Source

VISIT_COMPARISONS = {
    "eq": condition("department_id", "=", "INPATIENT"),
    "ne": condition("class_name", "!=", "Non Kelas"),
    "gt": condition("los_in_day", ">", 7),
    "ge": condition("visit_date", ">=", "2026-03-01"),
    "lt": condition("date_of_birth", "<", "1950-01-01"),
    "le": condition("visit_time", "<=", "07:30"),
    "flag": condition("is_palliative_care", "=", 1),
    "quote": condition("patient_name", "=", "x' OR '1'='1"),
}

VISIT_MEMBERSHIPS = {
    "texts": condition(
        "department_id", "IN", ["EMERGENCY", "DIAGNOSTIC", "EMERGENCY", "inpatient"]
    ),
    "numbers": condition("los_in_day", "IN", [3, "5", 14]),
    "scalar": condition("class_name", "IN", "Utama"),
    "empty": condition("gender", "IN", []),
}

NOTE_PATTERNS = {
    "ordered": condition("note_text", "LIKE", "%SESAK%memburuk%"),
    "prefix": condition("note_text", "LIKE", "_emam%"),
    "quote": condition("note_text", "LIKE", "%jum'at%"),
    "suffix": condition("note_text", "LIKE", "%infus."),
}

# The empty groups represent search form sections that were left blank.
FLAGGED_RESULTS = all_of(
    any_of(
        condition("result_flag", "IN", ["HH", "LL"]),
        all_of(
            condition("result_flag", "=", "H"),
            condition("metric_result_value", ">=", 20),
        ),
        all_of(),
    ),
    any_of(),
    [
        condition("metric_unit", "LIKE", "%/dl"),
        condition("fraction_display_order", "!=", 2),
    ],
)

_UNATTRIBUTED = raw(
    "transaction_date BETWEEN '2025-01-01' AND '2025-12-31'"
    " AND (mrn IS NULL OR paramedic_name IS NULL)"
)
UNATTRIBUTED_ORDERS = {
    "alone": _UNATTRIBUTED,
    "nested": all_of(
        any_of(_UNATTRIBUTED, condition("kind", "=", "imaging")),
        condition("is_deleted", "=", 0),
    ),
}


def filter_table(
    spark: SparkSession, source: Source, relation: str, where: Filter = None
) -> DataFrame:
    """Return the rows of a source relation that match a filter."""
    return filter_rows(Hospital.at(spark, source)[relation], where)


def filter_by_comparison(
    spark: SparkSession,
    source: Source,
    filters: Mapping[str, Filter] = VISIT_COMPARISONS,
) -> DataFrame:
    """Return the visits matching each named comparison. Values are cast to the column's type."""
    visits = Hospital.at(spark, source)["visits"]
    return label_matches(visits, filters).select("filter_name", "visit_id")


def filter_by_membership(
    spark: SparkSession,
    source: Source,
    filters: Mapping[str, Filter] = VISIT_MEMBERSHIPS,
) -> DataFrame:
    """Return the visits matching each named IN filter. An empty list matches nothing."""
    return filter_by_comparison(spark, source, filters)


def filter_by_pattern(
    spark: SparkSession, source: Source, filters: Mapping[str, Filter] = NOTE_PATTERNS
) -> DataFrame:
    """Return the chart entries matching each named LIKE pattern, ignoring case."""
    entries = Hospital.at(spark, source)["chart_entries"]
    return label_matches(entries, filters).select(
        "filter_name", "kind", "entry_id", "visit_id"
    )


def filter_by_tree(
    spark: SparkSession, source: Source, where: Filter = FLAGGED_RESULTS
) -> DataFrame:
    """Return the laboratory results matching a nested filter."""
    return filter_table(spark, source, "lab_results", where).select(
        "charge_transaction_id",
        "item_id",
        "fraction_name",
        "metric_result_value",
        "metric_unit",
        "result_flag",
    )


def filter_by_raw_predicate(
    spark: SparkSession,
    source: Source,
    filters: Mapping[str, Filter] = UNATTRIBUTED_ORDERS,
) -> DataFrame:
    """Return the orders matching each named filter. Filters are trusted and may contain raw SQL."""
    orders = Hospital.at(spark, source)["exam_orders"]
    return label_matches(orders, filters, trusted=True).select(
        "filter_name",
        "transaction_id",
        "kind",
        "item_id",
        "visit_id",
        "mrn",
        "transaction_date",
    )
