"""Checks that help a pharmacist review prescriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, lower, trim, when

from chartspark.functions.clinical import is_current_allergy
from chartspark.operators.skew import join_aggregate, salted_join
from chartspark.operators.text_match import find_containing
from chartspark.operators.timeline import with_nearest_events
from chartspark.plans.clinical.vitals import WEIGHT_LABEL, extract_vital_readings
from chartspark.sources.hospital import Hospital, Source

# Shorter allergens are placeholders or fragments that would match almost any drug.
_MIN_ALLERGEN_LENGTH = 3


def weight_at_prescription(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescription with the patient's latest weight as of the visit date."""
    hospital = Hospital.at(spark, source)
    visits = hospital.held_visits().select("visit_id", "mrn", "visit_date").dropna()
    weight_readings = (
        extract_vital_readings(hospital, WEIGHT_LABEL)
        .drop("mrn")
        .join(visits, "visit_id")
        .select("mrn", "entry_date", "entry_id", "weight")
    )
    visits_with_weight = with_nearest_events(
        visits, weight_readings, "mrn", "visit_date", forward=False
    )
    return (
        hospital.entries("prescription")
        .select("entry_id", "visit_id", "drug_name", "dose")
        .distinct()
        .join(visits_with_weight, "visit_id")
        .select(
            "entry_id",
            "visit_id",
            "mrn",
            "drug_name",
            "dose",
            "nearest.weight",
            col("nearest.entry_date").alias("weighed_on"),
        )
    )


def allergy_prescription_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find prescriptions whose drug text contains one of the patient's recorded allergens.

    Drug texts are matched against allergens once for the whole hospital. The allergy join then
    uses both patient and allergen as keys, avoiding a per-patient cross join.
    """
    hospital = Hospital.at(spark, source)
    allergies = (
        hospital["chart_entries"]
        .where(is_current_allergy() & isnotnull("mrn"))
        .withColumn("pattern", lower(trim("allergen")))
        .where(length("pattern") >= _MIN_ALLERGEN_LENGTH)
    )
    drug_text = when(col("is_compound"), col("medication_line")).otherwise(
        col("drug_name")
    )
    prescriptions = (
        hospital.entries("prescription")
        .select("entry_id", "visit_id", "recorded_at", drug_text.alias("drug_text"))
        .withColumn("text", lower("drug_text"))
    )
    allergen_matches = find_containing(prescriptions, allergies, wildcards=False)
    candidates = (
        salted_join(
            prescriptions, allergen_matches, ["text"], "inner", spread_by="entry_id"
        )
        .drop("text")
        .distinct()
        .join(hospital.held_visits().select("visit_id", "mrn"), "visit_id")
    )
    known_allergies = allergies.groupBy("mrn", "pattern").agg(
        F.min("recorded_at").alias("known_since")
    )
    return join_aggregate(
        candidates, known_allergies, ["mrn", "pattern"], "inner"
    ).select(
        "entry_id",
        col("pattern").alias("allergen"),
        "visit_id",
        "mrn",
        "drug_text",
        (col("known_since") <= col("recorded_at")).alias("known_before"),
    )
