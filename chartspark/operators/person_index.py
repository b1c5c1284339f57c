"""Look up visits by person in a stored layout, without scanning all registrations or visits."""

from pyspark.sql import DataFrame

from chartspark.codes import Codes
from chartspark.functions.clinical import is_valid_visit
from chartspark.operators.charts import SELECTION_KEYS
from chartspark.operators.selection import (
    select_registered_persons,
    get_person_registrations,
    get_person_visits,
)
from chartspark.sources.layouts import Layout, Lookup, origin
from chartspark.sources.scratch import materialize


def _select_visit_dates(visits: DataFrame, codes: Codes) -> DataFrame:
    valid_visits_df = visits.where(is_valid_visit(codes))
    visit_columns = "registration_id", "visit_date", "visit_time"
    return valid_visits_df.select(*visit_columns, *SELECTION_KEYS, *origin(visits))


def _select_person_registrations(registrations: DataFrame, _: Codes) -> DataFrame:
    return select_registered_persons(registrations, *origin(registrations))


REGISTRATIONS = Lookup(
    "registrations", "registrations", "person_key", _select_person_registrations
)
VISIT_DATES = Lookup("visit_dates", "visits", "registration_id", _select_visit_dates)
PERSON_LOOKUPS = REGISTRATIONS, VISIT_DATES


def lookup_person_visits(layout: Layout, persons: DataFrame) -> DataFrame:
    """Return the ``person_key``, date, time and ``SELECTION_KEYS`` of the persons' valid visits.

    ``persons`` is a materialized table of ``person_key`` values and may contain duplicates. If
    ``PERSON_LOOKUPS`` are not stored, every call scans all registrations.
    """
    hospital = layout.hospital
    person_keys_df = persons.select("person_key")
    if layout.stores(REGISTRATIONS):
        registrations_df = layout.rows_of(REGISTRATIONS, person_keys_df)
    else:
        registrations_df = get_person_registrations(
            hospital["registrations"], person_keys_df.distinct()
        )
    if not layout.stores(VISIT_DATES):
        return get_person_visits(
            _select_visit_dates(hospital["visits"], hospital.codes), registrations_df
        ).drop("registration_id")
    registrations_df = materialize(registrations_df, "registrations")
    return (
        layout.rows_of(VISIT_DATES, registrations_df)
        .join(registrations_df, "registration_id")
        .drop("registration_id")
    )
