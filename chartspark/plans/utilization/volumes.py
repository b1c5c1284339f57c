"""Reports on visit volumes, patient counts and payer mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    try_divide,
    when,
)

from chartspark.operators.headers import with_payer_flag
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output

_TOTAL_LABEL = "ALL"

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def visit_payer_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up visits, patients and the state-insurance share by month and department.

    total_level is 0 for a month and department, 1 for a monthly subtotal and 2 for the grand total.
    """
    hospital = Hospital.at(spark, source)
    group_cols = ["visit_month", "department_id"]
    per_patient = (
        with_payer_flag(hospital.held_visits(), hospital["visits"], hospital.codes)
        .withColumn("visit_month", date_format("visit_date", "yyyy-MM"))
        .fillna("UNKNOWN", group_cols)
        .groupBy(*group_cols, "mrn")
        .agg(
            count("*").alias("visits"),
            F.sum("is_bpjs").alias("insured"),
            count("is_bpjs").alias("with_payer"),
        )
    )
    # Add a zero-count row so that the rollup emits a grand total even for empty input.
    placeholder_row = spark.range(1).toDF("visits")
    return (
        per_patient.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            sum(grouping(name).cast("int") for name in group_cols).alias("total_level"),
            F.sum("visits").alias("visit_count"),
            F.sum(when(isnull("mrn"), col("visits")).otherwise(0)).alias(
                "guest_visits"
            ),
            count_distinct("mrn").alias("patient_count"),
            coalesce(F.sum("insured"), lit(0)).alias("bpjs_visits"),
            try_divide(F.sum("insured"), F.sum("with_payer")).alias("bpjs_share"),
        )
        .where((col("visit_count") > 0) | (col("total_level") == len(group_cols)))
        .fillna(_TOTAL_LABEL, group_cols)
        .select(
            "total_level",
            *group_cols,
            "visit_count",
            "guest_visits",
            "patient_count",
            "bpjs_visits",
            "bpjs_share",
        )
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct patients per service unit, by month and across all months.

    The monthly sketches are written to ``patient_sketches``; ``estimate_distinct_patients`` can
    merge them for any other month range without rescanning the visits.
    """
    monthly_sketches = (
        Hospital.at(spark, source)
        .held_visits()
        .dropna(subset=["mrn", "service_unit_name", "visit_date"])
        .groupBy(
            "service_unit_name",
            date_format("visit_date", "yyyy-MM").alias("visit_month"),
        )
        .agg(
            count("*").alias("visit_count"),
            hll_sketch_agg("mrn", _SKETCH_PRECISION).alias("patients"),
        )
    )
    sketches = Output.under(spark, output, "patient_sketches").publish(monthly_sketches)
    by_month = sketches.withColumn("patient_estimate", hll_sketch_estimate("patients"))
    overall = estimate_distinct_patients(sketches).withColumn(
        "visit_month", lit(_TOTAL_LABEL)
    )
    return by_month.drop("patients").unionByName(overall)


def estimate_distinct_patients(
    sketches: DataFrame, first_month: str | None = None, last_month: str | None = None
) -> DataFrame:
    """Count visits and estimate distinct patients per unit over an inclusive ``yyyy-MM`` range."""
    if first_month:
        sketches = sketches.where(col("visit_month") >= first_month)
    if last_month:
        sketches = sketches.where(col("visit_month") <= last_month)
    return sketches.groupBy("service_unit_name").agg(
        F.sum("visit_count").alias("visit_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    )
