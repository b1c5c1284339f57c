"""Visit features encoded as arrays of tokens.

A missing value gets its own token or is omitted, so models need no imputation or null handling.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    lit,
    trim,
    when,
)

from chartspark.functions.lists import or_empty
from chartspark.functions.text import concat_parts, split_unicode_words
from chartspark.operators.skew import salted_join
from chartspark.sources.hospital import Hospital

AGE_THRESHOLDS = range(10, 100, 10)


def categorical_tokens(*col_names: str) -> Column:
    """Encode each column as a token such as ``gc_triage=X310^001``, or ``gc_triage=`` if null."""
    return array(
        *(concat_parts(lit(f"{c}="), trim(col(c).cast("string"))) for c in col_names)
    )


def threshold_tokens(col_name: str, thresholds: Iterable[int]) -> Column:
    """Emit a token per threshold reached, so a linear model can fit nonlinear effects."""
    value = col(col_name)
    return array(
        *(
            when(value >= threshold, f"{col_name}>={threshold}")
            for threshold in thresholds
        )
    )


def tokens(*arrays: Column | str) -> Column:
    return array_compact(concat(*map(or_empty, arrays))).alias("tokens")


def with_registration(visits: DataFrame, hospital: Hospital) -> DataFrame:
    registrations = hospital["registrations"][
        "registration_id", "gc_triage", "is_pregnant", "age_in_year"
    ]
    return visits.join(registrations, "registration_id", "left")


def filter_by_visits(
    records: DataFrame, visits: DataFrame, record_id_col: str
) -> DataFrame:
    """Semi-join records to visits, with salting so a skewed visit is pre-aggregated in parallel."""
    visit_ids = visits.select("visit_id")
    return salted_join(
        records, visit_ids, ["visit_id"], "left_semi", spread_by=record_id_col
    )


def complaint_words(hospital: Hospital, visits: DataFrame) -> DataFrame:
    """Return the distinct ``complaint_words`` of each given visit that has a complaint."""
    words = split_unicode_words(concat_ws(" ", "chief_complaint_text", "hpi_summary"))
    return (
        filter_by_visits(hospital.live_entries("complaint"), visits, "entry_id")
        .select("visit_id", explode_outer(array_distinct(words)).alias("word"))
        .groupBy("visit_id")
        .agg(collect_set("word").alias("complaint_words"))
    )
