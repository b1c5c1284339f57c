"""Data quality reports on documentation completeness and the validity of entry times."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    trim,
    trunc,
    when,
)

from chartspark.functions.clock import (
    BASE_DAY,
    clock_text,
    replace_dots_with_colons,
    format_iso_timestamp,
)
from chartspark.functions.text import is_null_or_empty
from chartspark.operators.charts import Charts
from chartspark.operators.sections import candidate_sections
from chartspark.profiles import HISTORY
from chartspark.sources.hospital import Hospital, Source

# Section types required for a complete visit, keyed by output count column.
_EXPECTED_SECTIONS = {
    "with_complaint": "ChiefComplaint",
    "with_vitals": "VitalSign",
    "with_diagnosis": "Diagnosis",
    "with_physician_note": "PhysicianNote",
}


def normalize_clock_times(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw entry time to a timestamp, marked valid, repaired, invalid or missing."""
    raw_time = col("entry_time")
    parsed_time = col("clock")
    status = (
        when(is_null_or_empty(trim(raw_time)), "missing")
        .when(parsed_time.isNull(), "invalid")
        .when(raw_time.contains("."), "repaired")
        .otherwise("valid")
    )
    return (
        Hospital.at(spark, source)["chart_entries"]
        .select("kind", "entry_id", "entry_date", "entry_time")
        .distinct()
        .withColumn("clock", clock_text(replace_dots_with_colons(raw_time)))
        .select(
            "kind",
            "entry_id",
            "entry_time",
            format_iso_timestamp(lit(BASE_DAY), parsed_time)
            .try_cast("timestamp_ntz")
            .alias("clean_time"),
            format_iso_timestamp(col("entry_date"), parsed_time)
            .try_cast("timestamp_ntz")
            .alias("entry_at"),
            status.alias("time_status"),
        )
    )


def documentation_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits with each expected section, and the share with all, by department and month."""
    charts = Charts(Hospital.at(spark, source))
    section_type = col("section_type")
    section_flags = (
        candidate_sections(charts, HISTORY)
        .groupBy("visit_id")
        .agg(
            *(
                bool_or(section_type == t).alias(name)
                for name, t in _EXPECTED_SECTIONS.items()
            )
        )
    )
    is_complete = reduce(and_, map(col, _EXPECTED_SECTIONS))
    return (
        charts.visits.where(isnotnull("visit_date"))
        .fillna({"department_id": "UNKNOWN"})
        .join(section_flags, "visit_id", "left")
        .groupBy("department_id", trunc("visit_date", "month").alias("visit_month"))
        .agg(
            count("*").alias("visit_count"),
            *(count_if(name).alias(name) for name in _EXPECTED_SECTIONS),
            count_if(is_complete.isNull()).alias("without_sections"),
            (count_if(is_complete) / count("*")).alias("complete_share"),
        )
    )
