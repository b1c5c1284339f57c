"""Filter predicates and value parsing for clinical records."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    replace,
    trim,
    when,
)

from chartspark.codes import Codes
from chartspark.functions.text import equals_ignore_case

_MEASUREMENT_PATTERN = r"^ *[0-9]{1,6}([.,][0-9]{1,2})? *\z"


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def is_not_deleted() -> Column:
    """Match rows where ``is_deleted`` is false; a null flag does not match."""
    return ~col("is_deleted")


def is_not_voided() -> Column:
    return isnull("void_reason")


def is_current_allergy() -> Column:
    """Match non-deleted allergies, keeping null flags since omitting an allergy is riskier."""
    return is_kind("allergy") & ~coalesce("is_deleted", lit(False))


def has_status_not_in(column: str, excluded: Iterable[str]) -> Column:
    """Match rows whose status is non-null and not in ``excluded``."""
    return ~col(column).isin(*excluded)


def is_valid_visit(codes: Codes) -> Column:
    """Match visits whose status is non-null and not cancelled."""
    return has_status_not_in("gc_visit_status", [codes.cancelled_visit])


def is_inpatient_stay(codes: Codes) -> Column:
    """Match valid visits in the inpatient department."""
    return is_valid_visit(codes) & (col("department_id") == codes.inpatient)


def is_active_appointment(codes: Codes) -> Column:
    """Match appointments whose status is non-null and not cancelled."""
    return has_status_not_in("gc_appointment_status", codes.called_off_appointments)


def is_state_insured(codes: Codes) -> Column:
    """Match visits where both payer fields on the same row identify the state insurer."""
    name_matches = lower("business_partner_name").contains(
        codes.state_insurer_name.lower()
    )
    return name_matches & equals_ignore_case("customer_type", codes.state_insurer_type)


def is_abnormal_result(codes: Codes) -> Column:
    """Match lab results with any non-null flag other than normal, including an empty string."""
    return isnotnull("result_flag") & ~equals_ignore_case(
        "result_flag", codes.normal_result
    )


def visited_between(start_date: date | None, end_date: date | None) -> Column:
    """Match visit_date to optional inclusive bounds; null dates pass only if neither is set."""
    condition = lit(True)
    if start_date:
        condition &= col("visit_date") >= start_date
    if end_date:
        condition &= col("visit_date") <= end_date
    return condition


def numeric_reading(text: Column) -> Column:
    """Parse a vital sign with a decimal point or comma; return null for non-numeric text."""
    number = replace(trim(text), lit(","), lit(".")).try_cast("decimal(18,2)")
    return when(text.rlike(_MEASUREMENT_PATTERN), number)
