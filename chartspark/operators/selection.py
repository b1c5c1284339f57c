"""Select visits by person, recency or page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit, when

from chartspark.functions.clinical import is_kind
from chartspark.functions.text import concat_parts
from chartspark.operators.id_sets import IdSet
from chartspark.operators.ordering import top_n_per_group, number_rows
from chartspark.operators.skew import join_aggregate
from chartspark.sources.scratch import materialize

_GUEST_PREFIX = "GUEST-"


def newest_first() -> list[Column]:
    """Return the sort order for newest visits first; visit_time is compared as a raw string."""
    return [desc("visit_date"), desc("visit_time"), desc("visit_id")]


def history_order() -> list[Column]:
    """Return the sort order for history documents: guests (null mrn) first, then by patient."""
    return [asc("mrn"), desc("visit_date"), desc("visit_id")]


def select_registered_persons(
    registrations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select each registration's ``person_key``: the mrn, or the prefixed guest id if it is null."""
    person_key = coalesce(
        col("mrn").cast("string"), concat_parts(lit(_GUEST_PREFIX), "guest_id")
    )
    return registrations.select(
        "registration_id", person_key.alias("person_key"), *extra_columns
    )


def get_person_registrations(registrations: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the ``select_registered_persons`` rows for ``persons`` (unique on ``person_key``)."""
    registered_persons = select_registered_persons(registrations)
    person_keys = persons.select("person_key")
    return join_aggregate(registered_persons, person_keys, ["person_key"], "left_semi")


def get_person_visits(visits: DataFrame, registered_persons: DataFrame) -> DataFrame:
    """Return the visits for ``select_registered_persons`` rows, each with its ``person_key``.

    The registrations are materialized first so that a small set does not shuffle all visits.
    Registrations for many persons are scattered across the table, so large sets get no pre-filter.
    """
    registrations = materialize(registered_persons, "registrations")
    if registration_ids := IdSet.if_few(registrations.select("registration_id")):
        visits = visits.where(registration_ids.near("registration_id"))
    return visits.join(registrations, "registration_id")


def select_person_names(persons: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ``person_key`` and name of every patient and guest, whose ids may overlap."""
    person_key = concat_parts(when(is_kind("guest"), _GUEST_PREFIX), "person_id").alias(
        "person_key"
    )
    return persons.where(is_kind("patient", "guest")).select(
        person_key, "full_name", *extra_columns
    )


def get_latest_visits(
    visits: DataFrame, group_key: str, limit: int | None
) -> DataFrame:
    """Return the latest ``limit`` visits per ``group_key``, or all if ``limit`` is None or 0."""
    return (
        top_n_per_group(visits, [group_key], newest_first(), limit, "visit_rank")
        if limit
        else visits
    )


def get_page_after(
    visits: DataFrame, last_visit_id: int, limit: int | None
) -> DataFrame:
    """Return the ``limit`` visits with the smallest ids after the cursor, regardless of status."""
    remaining = visits.where(col("visit_id") > last_visit_id)
    return (
        remaining
        if limit is None
        else remaining.orderBy("visit_id").limit(_validate_page_size(limit))
    )


def paginate_visits(
    visits: DataFrame, last_visit_id: int, limit: int, first_page: int = 1
) -> DataFrame:
    """Return every visit after the cursor with its ``page_no`` under keyset pagination."""
    page_no = expr(f"(position - 1) div {_validate_page_size(limit)}") + first_page
    numbered = number_rows(
        get_page_after(visits, last_visit_id, None), [], ["visit_id"], "position"
    )
    return numbered.withColumn("page_no", page_no).drop("position")


def _validate_page_size(limit: int) -> int:
    if limit <= 0:
        raise ValueError(f"limit must be positive, not {limit}")
    return limit
