"""Read, search and tail logs across all hosts, and extract errors from them.

The reports read the service_logs table or, with ``from_files``, treat ``source`` as a folder of
raw log files.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    convert_timezone,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from chartspark.functions.clock import local_timestamp_literal
from chartspark.functions.lists import collect_sorted_list
from chartspark.functions.log_lines import (
    is_selected_log_file,
    logged_at,
    extract_service_name,
)
from chartspark.operators.logs import parse_log_lines
from chartspark.operators.ordering import top_n_per_group, look_back
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.log_files import read_log_lines

_FILE_KEYS = ["host_name", "file_name"]


def parse_log_folder(
    spark: SparkSession,
    folder: str,
    services: Sequence[str] | None = None,
    stream: str = "both",
) -> DataFrame:
    """Read, number and parse every line of the current and rotated log files under a folder."""
    return parse_log_lines(read_log_lines(spark, folder, services, stream))


def search_logs_by_time(
    spark: SparkSession,
    source: Source,
    start: str | None = "2026-09-07 09:00:00",
    end: str | None = "2026-09-07 10:00:00",
    zone: str = "Asia/Jakarta",
    services: Sequence[str] | None = None,
    stream: str = "both",
    from_files: bool = False,
) -> DataFrame:
    """Return lines timestamped within an inclusive local time range; an empty bound is open-ended."""
    line = col("line_text")
    local_ts = convert_timezone(lit("UTC"), lit(zone), logged_at(line))
    lines = load_log_lines(spark, source, from_files, services, stream)
    # Timestamps sort lexicographically, so a wider string range filters out most lines in the
    # scan, before parsing.
    if start:
        start_time = datetime.fromisoformat(start)
        lines = lines.where(line >= _to_timestamp_prefix(start_time, -1)).where(
            local_ts >= local_timestamp_literal(start_time)
        )
    if end:
        end_time = datetime.fromisoformat(end)
        lines = lines.where(line <= _to_timestamp_prefix(end_time, +1)).where(
            local_ts <= local_timestamp_literal(end_time)
        )
    timestamped_lines = lines.select(
        *_FILE_KEYS, "line_no", local_ts.alias("ts_local"), line
    )
    return timestamped_lines.where(isnotnull("ts_local"))


def tail_log_files(
    spark: SparkSession,
    source: Source,
    count: int = 50,
    services: Sequence[str] | None = None,
    stream: str = "both",
    from_files: bool = False,
) -> DataFrame:
    """Return the last ``count`` physical lines of each file; from_end is 1 for the final line."""
    lines = load_log_lines(spark, source, from_files, services, stream)
    return _tail_files(lines, count).select(
        *_FILE_KEYS, "line_no", "from_end", "line_text"
    )


def last_error_per_service(
    spark: SparkSession, source: Source, from_files: bool = False
) -> DataFrame:
    """Return the last line of each service's current error log, if non-empty, as a status check."""
    lines = load_log_lines(spark, source, from_files, stream="stderr")
    current_log_lines = lines.where(col("file_name").rlike(r"^[^.]+\.err\.log\z"))
    service = extract_service_name(col("file_name")).alias("service")
    last_lines = _tail_files(current_log_lines, 1).where(col("line_text") != "")
    return last_lines.select("host_name", service, "line_no", "line_text")


def log_error_incidents(
    spark: SparkSession, source: Source, from_files: bool = False
) -> DataFrame:
    """Return each logged error with its stack trace, which ends at the file's next timestamped line."""
    parsed_lines = parse_log_lines(load_log_lines(spark, source, from_files))
    is_error = col("log_level").eqNullSafe("ERROR")
    errors = parsed_lines.where(is_error).select(
        *_FILE_KEYS, "line_no", "ts_utc", "message"
    )

    # Timestamped lines only mark trace boundaries, so drop their text before the shuffle.
    continuation_text = when(isnull("ts_utc"), col("line_text")).alias("loose_text")
    flagged_lines = parsed_lines.select(
        *_FILE_KEYS, "line_no", is_error.alias("is_error"), continuation_text
    )
    entry_header = when(isnull("loose_text"), struct("line_no", "is_error"))
    traces = (
        look_back(flagged_lines, _FILE_KEYS, ["line_no"], "owner", entry_header)
        .where(isnotnull("loose_text") & col("owner.is_error"))
        .select(
            *_FILE_KEYS, "owner.line_no", col("line_no").alias("position"), "loose_text"
        )
        .groupBy(*_FILE_KEYS, "line_no")
        .agg(
            F.count("*").alias("trace_lines"),
            array_join(collect_sorted_list("loose_text", "position"), "\n").alias(
                "stack_trace"
            ),
        )
    )
    return errors.join(traces, [*_FILE_KEYS, "line_no"], "left").fillna(
        {"trace_lines": 0}
    )


def load_log_lines(
    spark: SparkSession,
    source: Source,
    from_files: bool,
    services: Sequence[str] | None = None,
    stream: str = "both",
) -> DataFrame:
    """Load the lines for the given services and stream from log files or the service_logs table."""
    if from_files:
        return read_log_lines(spark, source, services, stream)
    lines = Hospital.at(spark, source)["service_logs"]
    return lines.where(is_selected_log_file(col("file_name"), services, stream))


def _tail_files(lines: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(lines, _FILE_KEYS, [desc("line_no")], count, "from_end")


def _to_timestamp_prefix(local_time: datetime, offset_days: int) -> str:
    """Return the log line prefix for a shifted local time; a one-day shift covers any UTC offset."""
    try:
        return f"[{(local_time + timedelta(offset_days)).isoformat()}"
    except OverflowError:
        return "[" if offset_days < 0 else "[~"
