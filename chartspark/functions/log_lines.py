"""Column expressions for parsing gateway log lines and log file names.

Lines have the format ``[2026-09-05T02:41:07.519Z] [INFO] message``. Files are named
``api.out.log`` or ``api.err.log``, and ``api.out-20260905T000000.000.log`` once rotated.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract,
    substr,
    substring,
    substring_index,
    when,
)

LEVELS = ("INFO", "WARN", "ERROR")

# Maps each output stream to the marker that follows the service name in its file names.
STREAM_MARKERS = {"stdout": "out", "stderr": "err"}

_TIMESTAMP_PATTERN = (
    r"^\[(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\]"
)
_TIMESTAMP_LENGTH = len("[yyyy-MM-ddTHH:mm:ss.SSSZ]")


def logged_at(line: Column) -> Column:
    """Parse a line's leading UTC timestamp; return null if it is missing, truncated or invalid."""
    timestamp_text = substring(line, 2, _TIMESTAMP_LENGTH - len("[Z]"))
    return when(
        line.rlike(_TIMESTAMP_PATTERN), timestamp_text.try_cast("timestamp_ntz")
    )


def log_level(line: Column, timestamp: Column) -> Column:
    """Extract the log level that directly follows ``timestamp``, the line's ``logged_at`` value."""
    level = regexp_extract(
        line, rf"^.{{{_TIMESTAMP_LENGTH}}} \[({'|'.join(LEVELS)})\] ", 1
    )
    return when(timestamp.isNotNull(), nullif(level, lit("")))


def log_message(line: Column, level: Column) -> Column:
    """Extract the message after the log level, or the whole line if there is no level."""
    start = length(level) + (_TIMESTAMP_LENGTH + len(" [] ") + 1)
    return when(level.isNull(), line).otherwise(substr(line, start))


def extract_service_name(file_name: Column) -> Column:
    return substring_index(file_name, ".", 1)


def stream_of(file_name: Column) -> Column:
    return coalesce(
        *(
            when(file_name.rlike(rf"^[^.]*\.{marker}"), name)
            for name, marker in STREAM_MARKERS.items()
        )
    )


def is_selected_log_file(
    file_name: Column, services: Sequence[str] | None, stream: str
) -> Column:
    """Match log files by service (all if none are given) and stream (stdout, stderr or both)."""
    validate_stream(stream)
    in_services = (
        extract_service_name(file_name).isin(*services) if services else lit(True)
    )
    return (
        in_services
        if stream == "both"
        else in_services & (stream_of(file_name) == stream)
    )


def validate_stream(stream: str) -> None:
    if stream not in (*STREAM_MARKERS, "both"):
        raise ValueError(f"stream must be stdout, stderr or both, not {stream!r}")
