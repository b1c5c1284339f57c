"""Build the header fields of visit documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from chartspark.codes import Codes
from chartspark.functions.clinical import is_state_insured
from chartspark.functions.clock import (
    blank_as_midnight,
    clock_text,
    format_iso_timestamp,
)
from chartspark.operators.charts import Charts
from chartspark.operators.ordering import top_n_per_group
from chartspark.operators.skew import join_aggregate, salted_join

# Maps header fields to their source columns in visits. DPJP is the physician in charge.
RENAMED_FIELDS = {
    "attending_physician_name": "paramedic_name",
    "case_type_text": "case_type",
    "dpjp_name": "physician_name",
    "discharge_condition_text": "discharge_condition",
    "discharge_method_text": "discharge_method",
}


def build_visit_headers(charts: Charts) -> DataFrame:
    """Return the charts' visits with every header field that a profile can select."""
    visit_time = clock_text(blank_as_midnight(col("visit_time")))
    visits = with_payer_flag(charts.visits, charts.payers(), charts.hospital.codes)
    return visits.select(
        "*",
        *(col(column).alias(name) for name, column in RENAMED_FIELDS.items()),
        format_iso_timestamp(col("visit_date"), visit_time).alias("registration_date"),
    )


def with_payer_flag(visits: DataFrame, payers: DataFrame, codes: Codes) -> DataFrame:
    """Add is_bpjs: 1 if the state insurer pays for any visit of the same registration.

    The flag is null (unknown) for a visit without a registration number.
    """
    insured = payers.where(is_state_insured(codes)).select("registration_no").distinct()
    joined = join_aggregate(
        visits, insured.withColumn("is_bpjs", lit(1)), ["registration_no"]
    )
    flag = when(isnotnull("registration_no"), coalesce("is_bpjs", lit(0)))
    return joined.withColumn("is_bpjs", flag)


def with_triage(visits: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add triage level, pregnancy status and age from the visit's registration.

    Duplicate registration numbers resolve to the lowest registration_id.
    """
    deduplicated = top_n_per_group(
        registrations, ["registration_no"], ["registration_id"], 1
    )
    triage_df = deduplicated.select(
        "registration_no",
        col("gc_triage").alias("triage_level"),
        col("is_pregnant").alias("is_pregnant_patient"),
        "age_in_year",
    )
    return salted_join(
        visits, triage_df, ["registration_no"], "left", spread_by="visit_id"
    )
