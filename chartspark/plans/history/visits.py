"""Views of a person's visits that do not require rendered document sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from chartspark.functions.clinical import is_kind
from chartspark.operators.nesting import nest_children
from chartspark.operators.ordering import top_n_per_group
from chartspark.operators.selection import newest_first, select_registered_persons
from chartspark.sources.hospital import Hospital, Source


def last_visits_per_person(
    spark: SparkSession, source: Source, last_n: int = 3
) -> DataFrame:
    """Return the latest ``last_n`` visits for each patient and guest, ranked from 1."""
    hospital = Hospital.at(spark, source)
    person_registrations = select_registered_persons(hospital["registrations"])
    visits = hospital.held_visits().join(person_registrations, "registration_id")
    latest_visits = top_n_per_group(
        visits, ["person_key"], newest_first(), last_n, "visit_rank"
    )
    return latest_visits.select(
        "visit_id", "person_key", "visit_rank", "visit_date", "visit_time"
    )


def past_history_with_vitals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient visit with its past medical records and vital signs as two arrays.

    This is the raw view: cancelled visits and soft-deleted rows are included.
    """
    hospital = Hospital.at(spark, source)
    past_medical = hospital.entries("past_medical").select(
        "visit_id", "entry_id", "past_medical_summary"
    )
    headers = hospital.entries("vitals").select(
        "visit_id", col("entry_id").alias("parent_id")
    )
    detail_lines = hospital["detail_lines"].where(is_kind("vitals"))
    vital_signs = detail_lines.join(headers.distinct(), "parent_id").select(
        "visit_id",
        "parent_id",
        "vital_sign_label",
        "vital_sign_value",
        "value_unit",
        "is_deleted",
    )
    visits = hospital["visits"].where(isnotnull("mrn")).select("visit_id", "mrn")
    return nest_children(
        visits,
        "visit_id",
        past_medical=past_medical.distinct(),
        vital_signs=vital_signs,
    )
