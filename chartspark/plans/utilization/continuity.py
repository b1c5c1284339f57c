"""Continuity of care reports: readmissions, follow-up adherence and episodes of care."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from chartspark.functions.clinical import is_active_appointment, is_inpatient_stay
from chartspark.operators.components import connected_components
from chartspark.operators.skew import join_aggregate, salted_join
from chartspark.operators.timeline import with_nearest_events
from chartspark.sources.hospital import Hospital, Source

READMISSION_WINDOW_DAYS = 30

# An appointment counts as attended if the patient returns within this many days of the due date.
GRACE_PERIOD_DAYS = 7


def readmissions_within_30_days(spark: SparkSession, source: Source) -> DataFrame:
    """For each inpatient discharged alive, find the next admission 1 to 30 days later, if any."""
    hospital = Hospital.at(spark, source)
    stays = hospital["visits"].where(
        is_inpatient_stay(hospital.codes) & isnotnull("mrn")
    )
    discharges = stays.where(
        (col("discharge_date") >= col("visit_date")) & isnull("date_of_death")
    ).select(
        "visit_id",
        "mrn",
        "discharge_date",
        date_add("discharge_date", 1).alias("next_day"),
    )
    admissions = stays.select("mrn", "visit_date", "visit_id")

    gap_days = datediff("nearest.visit_date", "discharge_date")
    is_readmitted = coalesce(gap_days <= READMISSION_WINDOW_DAYS, lit(False))
    return with_nearest_events(
        discharges, admissions, "mrn", "next_day", forward=True
    ).select(
        "visit_id",
        "mrn",
        "discharge_date",
        is_readmitted.alias("is_readmitted"),
        when(is_readmitted, col("nearest.visit_id")).alias("readmission_visit_id"),
        when(is_readmitted, gap_days).alias("days_to_readmission"),
    )


def follow_up_adherence(
    spark: SparkSession, source: Source, as_of: str = "2026-09-30"
) -> DataFrame:
    """Classify each booked follow-up as on_time, late, missed or pending."""
    days_late = col("days_late")
    outcome = (
        when(days_late == 0, "on_time")
        .when(days_late > 0, "late")
        .when(
            date_add("due_date", GRACE_PERIOD_DAYS) > date.fromisoformat(as_of),
            "pending",
        )
        .otherwise("missed")
    )
    return _match_return_visits(Hospital.at(spark, source)).withColumn(
        "outcome", outcome
    )


def care_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each visit to an episode of visits linked by registrations or attended follow-ups."""
    hospital = Hospital.at(spark, source)
    visits = hospital.held_visits()
    # Link each visit to its registration's first visit (a star graph) to avoid all-pairs edges.
    first_visits = visits.groupBy("registration_id").agg(
        F.min("visit_id").alias("first_id")
    )
    registration_links = join_aggregate(
        visits, first_visits, ["registration_id"], "inner"
    )
    follow_up_links = _match_return_visits(hospital).select(
        "visit_id", "return_visit_id"
    )
    edges = (
        registration_links.select("visit_id", "first_id")
        .union(follow_up_links)
        .toDF("a", "b")
    )

    components = connected_components(edges).withColumnRenamed("node", "visit_id")
    members = visits.join(components, "visit_id", "left").select(
        "visit_id", "visit_date", coalesce("component", "visit_id").alias("component")
    )
    episodes = members.groupBy("component").agg(
        F.min("visit_id").alias("episode_id"),
        count("*").alias("episode_visits"),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
    )
    joined = salted_join(
        members, episodes, ["component"], "inner", spread_by="visit_id"
    )
    return joined.drop("component", "visit_date")


def _match_return_visits(hospital: Hospital) -> DataFrame:
    """Match each appointment to the patient's first other visit within the grace period, if any."""
    visits = (
        hospital.held_visits()
        .select("mrn", "visit_date", "visit_id")
        .dropna(subset="mrn")
    )
    appointments = (
        hospital.entries("appointment")
        .where(is_active_appointment(hospital.codes) & isnotnull("entry_date"))
        .select("entry_id", "visit_id", col("entry_date").alias("due_date"))
        .distinct()
        .join(visits.drop("visit_date"), "visit_id")
    )
    nearest = col("nearest")
    return_visit = when(nearest["visit_id"] != col("visit_id"), nearest).otherwise(
        col("second_nearest")
    )
    days_late = datediff(return_visit["visit_date"], "due_date")
    return with_nearest_events(
        appointments, visits, "mrn", "due_date", forward=True
    ).select(
        "entry_id",
        "visit_id",
        "mrn",
        "due_date",
        when(days_late <= GRACE_PERIOD_DAYS, return_visit["visit_id"]).alias(
            "return_visit_id"
        ),
        when(days_late <= GRACE_PERIOD_DAYS, days_late).alias("days_late"),
    )
