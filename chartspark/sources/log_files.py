"""Read gateway logs, stored as one directory per host and one file per service, stream and rotation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    when,
)

from chartspark.functions.log_lines import (
    STREAM_MARKERS,
    validate_stream,
    is_selected_log_file,
)
from chartspark.sources.folders import escape_glob
from chartspark.sources.scratch import materialize


def read_log_lines(
    spark: SparkSession,
    folder: str,
    services: Sequence[str] | None = None,
    stream: str = "both",
) -> DataFrame:
    """Read every physical line of the selected files into the service_logs schema."""
    lines = read_numbered_lines(
        spark, [folder], **_build_reader_options(services, stream)
    )
    log_lines = lines.select(*_origin_columns(col("file_path")), "line_no", line_text())
    return log_lines.where(is_selected_log_file(col("file_name"), services, stream))


def list_log_files(
    spark: SparkSession,
    folder: str,
    services: Sequence[str] | None = None,
    stream: str = "both",
) -> DataFrame:
    """Return the host_name, file_name, uri and size of the selected files without opening them."""
    reader = spark.read.format("binaryFile").options(
        **_build_reader_options(services, stream)
    )
    binary_files = reader.option("ignoreMissingFiles", "true").load(folder)
    uri = col("_metadata.file_path")
    size = col("_metadata.file_size")
    log_files = binary_files.select(
        *_origin_columns(_file_path()), uri.alias("uri"), size.alias("size")
    )
    return log_files.where(is_selected_log_file(col("file_name"), services, stream))


def read_numbered_lines(
    spark: SparkSession, paths: list[str], **options: str
) -> DataFrame:
    """Return the file_path, line_no and raw ``value`` of every line in the given files or directories.

    Large files are read by multiple tasks. Each task numbers the lines in its own split, and those
    numbers are then offset by the line counts of the preceding splits. The lines are materialized
    between the two steps, so a file that grows or rotates mid-job cannot shift the numbering.
    """
    raw_lines = spark.read.options(**options).text(paths, lineSep="\n")
    row_id = monotonically_increasing_id().alias("serial")
    with_metadata = raw_lines.select(
        "value", _file_path(), "_metadata.file_block_start", row_id
    )
    lines = materialize(with_metadata, "log-lines")
    split_keys = ["file_path", "file_block_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    split_offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(count("*").alias("line_count"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("line_count").over(cumulative_window) - col("last_serial")).alias(
                "shift"
            ),
        ),
        "log-splits",
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(split_offsets, split_keys).select("file_path", line_no, "value")


def stream_log_lines(
    spark: SparkSession,
    folder: str,
    services: Sequence[str] | None = None,
    stream: str = "both",
) -> DataFrame:
    """Stream the lines of each new file in ``folder``, without line numbers.

    The file source detects new files but not appends, so ship logs here only after they rotate.
    """
    lines = spark.readStream.options(**_build_reader_options(services, stream)).text(
        folder
    )
    log_lines = lines.select(*_origin_columns(_file_path()), line_text())
    return log_lines.where(is_selected_log_file(col("file_name"), services, stream))


def _build_reader_options(
    services: Sequence[str] | None, stream: str
) -> dict[str, str]:
    """Build options whose glob prunes other services and streams; ``is_selected_log_file`` is the exact filter."""
    validate_stream(stream)
    pattern = "*" if stream == "both" else f"{STREAM_MARKERS[stream]}*"
    if services:
        pattern = f"{{{','.join(map(escape_glob, services))}}}.{pattern}"
    elif stream != "both":
        pattern = f"*.{pattern}"
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true", "lineSep": "\n"}


def _file_path() -> Column:
    """Return the URL-decoded path of the input file."""
    uri = replace("_metadata.file_path", lit("+"), lit("%2B"))
    return url_decode(uri).alias("file_path")


def _origin_columns(path: Column) -> list[Column]:
    host = substring_index(substring_index(path, "/", -2), "/", 1)
    return [host.alias("host_name"), substring_index(path, "/", -1).alias("file_name")]


def line_text() -> Column:
    """Return the raw ``value`` column with the trailing carriage return of a CRLF ending removed."""
    line = col("value")
    without_cr = left(line, length(line) - 1)
    return when(line.endswith("\r"), without_cr).otherwise(line).alias("line_text")
