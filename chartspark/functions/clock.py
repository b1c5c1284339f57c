"""Parsing and normalization of manually entered times and dates."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, lpad, replace, trim, when

# Default date for times that have no date component.
BASE_DAY = "1900-01-01"

_TIME_PATTERN = r"^ *([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clock_text(typed: Column) -> Column:
    """Normalize ``H:mm`` or ``H:mm:ss`` to ``HH:mm:ss``; return null for anything else.

    A cast is too lenient, because it also accepts malformed values such as ``8`` and ``7:5``.
    """
    trimmed = trim(typed)
    with_seconds = when(length(trimmed) > 5, trimmed).otherwise(
        concat(trimmed, lit(":00"))
    )
    return when(typed.rlike(_TIME_PATTERN), lpad(with_seconds, 8, "0"))


def replace_dots_with_colons(typed: Column) -> Column:
    """Convert the local time notation ``08.30`` to ``08:30``."""
    return replace(typed, lit("."), lit(":"))


def blank_as_midnight(typed: Column) -> Column:
    return when(trim(typed) == "", "00:00").otherwise(typed)


def format_iso_timestamp(date_col: Column, time_col: Column) -> Column:
    """Format a date and a ``clock_text`` as ``yyyy-MM-ddTHH:mm:ss``; null if either is null."""
    return concat(date_col.cast("string"), lit("T"), time_col)


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format; return null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def local_timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session and Python time zones."""
    if timestamp.tzinfo:
        raise ValueError(f"give a local time without an offset, not {timestamp}")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
