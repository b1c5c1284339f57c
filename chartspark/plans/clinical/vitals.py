"""Parse free-text vital signs into numeric readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from chartspark.functions.clinical import is_kind, is_not_deleted, numeric_reading
from chartspark.functions.clock import clock_text, replace_dots_with_colons
from chartspark.operators.skew import join_aggregate
from chartspark.sources.hospital import Hospital, Source

# Maps each output column to its vital sign label in the source data.
VITAL_SIGN_LABELS = {
    "pulse": "Nadi",
    "temperature": "Suhu",
    "systolic": "Sistolik",
    "diastolic": "Diastolik",
    "breathing_rate": "Napas",
    "oxygen_saturation": "SpO2",
}
WEIGHT_LABEL = {"weight": "Berat Badan"}


def latest_vital_signs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vital sign's latest numeric reading per visit, possibly from different entries."""
    hospital = Hospital.at(spark, source)
    normalized_time = clock_text(replace_dots_with_colons(col("entry_time")))

    def get_latest_reading(vital_sign: str) -> Column:
        reading = when(
            isnotnull(vital_sign), struct("entry_date", "clock", "entry_id", vital_sign)
        )
        return F.max(reading)[vital_sign].alias(vital_sign)

    return (
        extract_vital_readings(hospital, VITAL_SIGN_LABELS)
        .withColumn("clock", normalized_time)
        .groupBy("visit_id")
        .agg(*map(get_latest_reading, VITAL_SIGN_LABELS))
        .join(hospital.held_visits().select("visit_id"), "visit_id")
    )


def extract_vital_readings(hospital: Hospital, labels: Mapping[str, str]) -> DataFrame:
    """Pivot active vitals entries to one column per label, dropping those with no numeric value.

    If an entry has duplicate labels, the maximum value is used. Units are ignored.
    """
    label = col("vital_sign_label")
    pivot_cols = [
        F.max(when(label == text, col("value"))).alias(name)
        for name, text in labels.items()
    ]
    pivoted = (
        hospital["detail_lines"]
        .where(is_kind("vitals") & is_not_deleted() & label.isin(*labels.values()))
        .withColumn("value", numeric_reading(col("vital_sign_value")))
        .groupBy(col("parent_id").alias("entry_id"))
        .agg(*pivot_cols)
        .dropna(how="all", subset=list(labels))
    )
    return join_aggregate(
        hospital.live_entries("vitals"), pivoted, ["entry_id"], "inner"
    )
