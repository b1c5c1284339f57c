"""Summary reports on patients and their diagnoses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lower,
    sort_array,
    trim,
    year,
)

from chartspark.functions.clinical import is_current_allergy, is_kind
from chartspark.functions.lists import or_empty
from chartspark.functions.text import has_content, is_not_blank
from chartspark.operators.ordering import top_n_per_group
from chartspark.sources.hospital import Hospital, Source


def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patient with visit statistics and distinct diagnoses and allergens."""
    hospital = Hospital.at(spark, source)
    visits = hospital.held_visits()
    visit_stats = visits.groupBy("mrn").agg(
        count("*").alias("visit_count"),
        count_if(col("department_id") == hospital.codes.inpatient).alias(
            "inpatient_count"
        ),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
    )
    diagnoses = hospital.live_entries("diagnosis").select("visit_id", "diagnose_name")
    patient_diagnoses = diagnoses.join(visits.select("visit_id", "mrn"), "visit_id")
    allergies = hospital["chart_entries"].where(is_current_allergy())
    return (
        hospital["persons"]
        .where(is_kind("patient"))
        .select(col("person_id").alias("mrn"), "full_name")
        .join(visit_stats, "mrn", "left")
        .join(
            _vocabulary(patient_diagnoses, "diagnose_name", "diagnoses"), "mrn", "left"
        )
        .join(_vocabulary(allergies, "allergen", "allergens"), "mrn", "left")
        .fillna(0, ["visit_count", "inpatient_count"])
        .withColumns({name: or_empty(name) for name in ("diagnoses", "allergens")})
    )


def top_diagnoses_per_unit(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top diagnoses by visit count for each service unit and year."""
    hospital = Hospital.at(spark, source)
    group_cols = ["service_unit_name", "visit_year"]
    visits = hospital.held_visits().withColumn("visit_year", year("visit_date"))
    counts = (
        hospital.live_entries("diagnosis")
        .where(is_not_blank("diagnose_name"))
        .select("visit_id", lower(trim("diagnose_name")).alias("diagnosis"))
        .distinct()
        .join(visits.dropna(subset=group_cols), "visit_id")
        .groupBy(*group_cols, "diagnosis")
        .agg(
            count("*").alias("visit_count"),
            count_distinct("mrn").alias("patient_count"),
        )
    )
    sort_cols = [desc("visit_count"), "diagnosis"]
    ranked = top_n_per_group(counts, group_cols, sort_cols, top, "diagnosis_rank")
    return ranked.select(
        *group_cols, "diagnosis_rank", "diagnosis", "visit_count", "patient_count"
    )


def _vocabulary(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Collect distinct values per patient. Partial aggregation deduplicates before the shuffle."""
    values = sort_array(collect_set(trim(input_col)))
    return df.where(has_content(input_col)).groupBy("mrn").agg(values.alias(output_col))
