"""Process a single history request, returning one row per visit with doc_no as the sort key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartspark.codes import Codes
from chartspark.functions.clinical import visited_between
from chartspark.functions.text import contains_pattern
from chartspark.operators.replies import serialize_replies
from chartspark.operators.selection import (
    get_latest_visits,
    select_person_names,
    select_registered_persons,
    get_person_registrations,
    get_person_visits,
)
from chartspark.plans.history.documents import (
    build_selected_documents,
    assign_document_numbers,
    materialize_selection,
)
from chartspark.plans.history.request import HistoryRequest
from chartspark.profiles import HISTORY, HISTORY_V1, Profile
from chartspark.sources.hospital import Hospital, Source


def patient_history(
    spark: SparkSession,
    source: Source,
    mrn: int | None = None,
    name: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    last_n: int | None = None,
    version: int = 2,
) -> DataFrame:
    """Return the visit history for an MRN, or for everyone whose name contains ``name``.

    In ``name``, ``%`` matches any sequence of characters and ``_`` matches one. ``last_n`` keeps
    each person's latest visits within the date range. If both ``mrn`` and ``name`` are given,
    version 2 uses only ``mrn``, whereas version 1 returns the visits that match either.
    """
    request = HistoryRequest.checked(mrn, name, date_from, date_to, last_n)
    hospital = Hospital.at(spark, source)
    return _build_ordered_documents(
        hospital, *_select_visits(hospital, request, version)
    ).drop("question")


def patient_history_reply(
    spark: SparkSession,
    source: Source,
    mrn: int | None = None,
    name: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    last_n: int | None = None,
    version: int = 2,
) -> DataFrame:
    """Return the ``patient_history`` result as one row with the JSON response that clients expect.

    The response is a single string built by one task; use ``patient_history`` for very long
    histories.
    """
    request = HistoryRequest.checked(mrn, name, date_from, date_to, last_n)
    hospital = Hospital.at(spark, source)
    selected_visits, profile = _select_visits(hospital, request, version)
    query = spark.range(1).toDF("question")
    documents = _build_ordered_documents(hospital, selected_visits, profile)
    return serialize_replies(query, documents, "question", ["doc_no"], profile).drop(
        "question"
    )


def patient_history_by_mrn(
    spark: SparkSession,
    source: Source,
    mrn: int = Codes.unidentified_mrn,
    date_from: str | None = "2025-01-01",
    date_to: str | None = "2025-12-31",
) -> DataFrame:
    """Return an MRN's visits in a date range; defaults to a year of the unidentified-patient MRN."""
    return patient_history(spark, source, mrn=mrn, date_from=date_from, date_to=date_to)


def patient_history_by_name(
    spark: SparkSession,
    source: Source,
    name: str = "wiralok",
    date_from: str | None = "2025-03-01",
    last_n: int | None = 3,
) -> DataFrame:
    """Return the latest visits of patients and guests matching a name; defaults to a common surname."""
    return patient_history(spark, source, name=name, date_from=date_from, last_n=last_n)


def patient_history_v1(
    spark: SparkSession,
    source: Source,
    mrn: int | None = Codes.unidentified_mrn,
    name: str | None = "wiralok",
    date_from: str | None = "2025-01-01",
    date_to: str | None = "2026-06-30",
    last_n: int | None = 5,
) -> DataFrame:
    """Search by MRN or name using the version 1 matching rules."""
    return patient_history(
        spark, source, mrn, name, date_from, date_to, last_n, version=1
    )


def _select_visits(
    hospital: Hospital, request: HistoryRequest, version: int
) -> tuple[DataFrame, Profile]:
    """Return the matching visits and version profile, treating the request as one query with ID 0."""
    if version == 1:
        visits = _match_visits_directly(hospital, request)
        profile = HISTORY_V1
    elif version == 2:
        visits = _match_visits_by_registration(hospital, request)
        profile = HISTORY
    else:
        raise ValueError(f"version must be 1 or 2, not {version!r}")
    return materialize_selection(visits.withColumn("question", lit(0))), profile


def _build_ordered_documents(
    hospital: Hospital, selected_visits: DataFrame, profile: Profile
) -> DataFrame:
    documents = build_selected_documents(hospital, selected_visits, profile)
    numbered_documents = documents.join(
        assign_document_numbers(selected_visits), "visit_id"
    )
    return numbered_documents.select("question", "doc_no", *documents.columns)


def _match_visits_by_registration(
    hospital: Hospital, request: HistoryRequest
) -> DataFrame:
    """Match visits by identifying the person through each visit's registration (version 2)."""
    registrations = hospital["registrations"]
    if request.mrn is not None:
        person_registrations = select_registered_persons(
            registrations.where(col("mrn") == request.mrn)
        )
    else:
        matches_name = contains_pattern(col("full_name"), lit(request.name))
        persons = select_person_names(hospital["persons"]).where(matches_name)
        person_registrations = get_person_registrations(registrations, persons)
    visits = hospital.held_visits().where(
        visited_between(request.date_from, request.date_to)
    )
    return get_latest_visits(
        get_person_visits(visits, person_registrations), "person_key", request.last_n
    )


def _match_visits_directly(hospital: Hospital, request: HistoryRequest) -> DataFrame:
    """Match on the visit's own columns (version 1), which treats all guests as one person."""
    is_match = lit(False)
    if request.mrn is not None:
        is_match |= col("mrn") == request.mrn
    if request.name is not None:
        is_match |= contains_pattern(col("patient_name"), lit(request.name))
    is_in_date_range = visited_between(request.date_from, request.date_to)
    return get_latest_visits(
        hospital.held_visits().where(is_match & is_in_date_range), "mrn", request.last_n
    )
