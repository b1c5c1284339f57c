"""Tail log files as they grow and rotate, ingesting every line exactly once.

Spark's file source reads each file once, in full, so it cannot see appends. Here each poll runs as
a batch job instead. A log is the series of files that a host writes under one name: the rotated
files in timestamp order, then the active file. Its position is the last rotated file that was read
plus a byte offset into the next file, even if that file has since been renamed. A poll therefore
reads only new bytes, and no number of rotations between polls duplicates or loses a line.

A file that is renamed or deleted during a poll is deferred to the next one, along with the later
files of its log. Earlier files are still committed, so even a log that rotates during every poll
makes progress. Lines and positions are committed atomically, so if two polls overlap, only the
first to commit takes effect.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from chartspark.operators.logs import PARSED_COLUMNS, parse_log_lines
from chartspark.sources.appends import AppendTable
from chartspark.sources.byte_ranges import RANGE_BYTES, read_new_lines
from chartspark.sources.log_files import line_text, list_log_files
from chartspark.sources.schemas import ID, TEXT, columns
from chartspark.sources.scratch import materialize, new_scratch_folder, scratch_step
from chartspark.streaming.runner import start

_LOG_KEY = ["host_name", "log_name"]
_LINES_SCHEMA = columns(host_name=TEXT, log_name=TEXT, line_seq=ID, **PARSED_COLUMNS)
_POSITIONS_SCHEMA = columns(
    host_name=TEXT,
    log_name=TEXT,
    last_stamp=TEXT,
    lines_stored=ID,
    offset=ID,
    head=BinaryType(),
    tail=BinaryType(),
    seen_size=ID,
    bytes_read=ID,
)
_INITIAL_POSITION = {"offset": 0, "head": b"", "tail": b""}
_ROTATION_TIMESTAMP_PATTERN = r"-([0-9]{8}T[0-9]{6}\.[0-9]{3})"


def follow_logs(
    spark: SparkSession,
    folder: str,
    output: str,
    services: Sequence[str] | None = None,
    stream: str = "both",
    every: str | None = None,
    last_lines: int | None = None,
    range_bytes: int = RANGE_BYTES,
) -> StreamingQuery:
    """Parse and store each line appended to the logs under ``folder`` exactly once.

    line_seq numbers a log's stored lines across rotations. A line is stored once its terminator is
    written. A truncated or replaced file is reread from the start. With ``last_lines``, a new
    output starts with that many trailing lines of each active file instead of the whole backlog.
    Without ``every``, the job polls once and stops. A task loads ``range_bytes`` at a time.
    """
    if range_bytes < 1 or (last_lines or 0) < 0:
        raise ValueError(
            "range_bytes must be positive, and last_lines cannot be negative"
        )
    list_files = partial(list_log_files, spark, folder, services, stream)

    def poll_logs(*_: object) -> None:
        with scratch_step(spark):
            _ingest_new_lines(spark, list_files, output, last_lines, range_bytes)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        trigger_stream.writeStream.foreachBatch(poll_logs),
        new_scratch_folder(spark, "clock"),
        every,
    )


def read_tailed_lines(spark: SparkSession, output: str) -> DataFrame:
    return _lines_table(spark, output).read(_LINES_SCHEMA)


def read_positions(spark: SparkSession, output: str) -> DataFrame:
    """Return each log's committed position, with bytes_read from the last poll that updated it."""
    return _lines_table(spark, output).progress(_POSITIONS_SCHEMA)[1]


def _ingest_new_lines(
    spark: SparkSession,
    list_files: Callable[[], DataFrame],
    output: str,
    last_lines: int | None,
    range_bytes: int,
) -> None:
    """Read new lines from the last committed batch's positions and append them as the next batch."""
    table = _lines_table(spark, output)
    last_batch_id, positions = table.progress(_POSITIONS_SCHEMA)
    listing = materialize(_add_rotation_columns(list_files()), "listing")
    unread_files = materialize(_find_unread_files(listing, positions), "unread")
    if unread_files.isEmpty() and last_batch_id is not None:
        return
    lines, ranges = read_new_lines(
        unread_files, last_lines if last_batch_id is None else None, range_bytes
    )
    newly_rotated = (
        _add_rotation_columns(list_files())
        .dropna(subset="stamp")
        .join(listing, "uri", "left_anti")
    )
    ranges = materialize(
        _filter_valid_ranges(
            ranges.join(unread_files.drop(*_INITIAL_POSITION), "uri"), newly_rotated
        ),
        "read",
    )

    batch_id = 0 if last_batch_id is None else last_batch_id + 1
    next_positions = _compute_next_positions(ranges).unionByName(
        positions.join(ranges, _LOG_KEY, "left_anti")
    )
    line_seq = (col("lines_before") + col("line_no")).alias("line_seq")
    numbered_lines = lines.join(ranges, ["uri", "start"]).select(
        *_LOG_KEY, line_seq, "file_name", line_text()
    )
    table.append(
        batch_id, parse_log_lines(numbered_lines).drop("file_name"), next_positions
    )


def _add_rotation_columns(files: DataFrame) -> DataFrame:
    rotation_ts = nullif(
        regexp_extract("file_name", _ROTATION_TIMESTAMP_PATTERN, 1), lit("")
    )
    log_name = regexp_replace("file_name", _ROTATION_TIMESTAMP_PATTERN, "")
    return files.withColumns(
        {
            "log_name": log_name,
            "stamp": rotation_ts,
            "is_closed": rotation_ts.isNotNull(),
        }
    )


def _find_unread_files(listing: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the unread files of each changed log; the first one resumes from the saved offset."""
    is_read = coalesce(col("stamp") <= col("last_stamp"), lit(False))
    rotation_window = Window.partitionBy(*_LOG_KEY).orderBy(asc_nulls_last("stamp"))
    is_resumed = (row_number().over(rotation_window) == 1) & isnotnull("offset")
    position_columns = {
        name: when(col("resumes"), col(name)).otherwise(initial_value)
        for name, initial_value in _INITIAL_POSITION.items()
    }
    return (
        listing.join(positions.drop("bytes_read"), _LOG_KEY, "left")
        .where(~is_read)
        .withColumn("resumes", is_resumed)
        .where("is_closed OR NOT resumes OR size != seen_size")
        .withColumns(position_columns)
        .fillna(0, "lines_stored")
    )


def _filter_valid_ranges(ranges: DataFrame, newly_rotated: DataFrame) -> DataFrame:
    """Keep each log's byte ranges that precede its first deferred file, adding ``lines_before``.

    A file is deferred if it could not be read or comes after a file rotated during this poll.
    """
    first_rotations = newly_rotated.groupBy(*_LOG_KEY).agg(
        F.min("stamp").alias("new_stamp")
    )
    is_after_rotation = coalesce(
        col("stamp") > col("new_stamp"), isnotnull("new_stamp")
    )
    rotation_window = Window.partitionBy(*_LOG_KEY).orderBy(asc_nulls_last("stamp"))
    running_line_count = F.sum("line_count").over(
        rotation_window.orderBy(asc_nulls_last("stamp"), "start")
    )
    return (
        ranges.join(first_rotations, _LOG_KEY, "left")
        .withColumn(
            "waits",
            F.max(is_after_rotation | isnull("line_count")).over(rotation_window),
        )
        .withColumn(
            "lines_before", col("lines_stored") + running_line_count - col("line_count")
        )
        .where("NOT waits")
    )


def _compute_next_positions(ranges: DataFrame) -> DataFrame:
    active_file_position = when(~col("is_closed"), struct(*_INITIAL_POSITION, "size"))
    initial_columns = (
        lit(value).alias(name) for name, value in _INITIAL_POSITION.items()
    )
    initial_position = struct(*initial_columns, lit(0).alias("size"))
    positions = ranges.groupBy(*_LOG_KEY).agg(
        F.max(greatest("stamp", "last_stamp")).alias("last_stamp"),
        F.max(col("lines_before") + col("line_count")).alias("lines_stored"),
        coalesce(F.max(active_file_position), initial_position).alias("current"),
        F.sum("bytes_read").alias("bytes_read"),
    )
    return (
        positions.select("*", "current.*")
        .drop("current")
        .withColumnRenamed("size", "seen_size")
    )


def _lines_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/lines")
