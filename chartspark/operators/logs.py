"""Transformations for log line DataFrames, whether read from files, a table or a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartspark.functions import log_lines as parts
from chartspark.sources.schemas import TIMESTAMP_NTZ, TEXT

PARSED_COLUMNS = {
    "service": TEXT,
    "log_stream": TEXT,
    "ts_utc": TIMESTAMP_NTZ,
    "log_level": TEXT,
    "message": TEXT,
    "line_text": TEXT,
}


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the service, log_stream, ts_utc, log_level and message columns before line_text."""
    line = col("line_text")
    file_name = col("file_name")
    parsed_df = (
        lines.withColumn("service", parts.extract_service_name(file_name))
        .withColumn("log_stream", parts.stream_of(file_name))
        .withColumn("ts_utc", parts.logged_at(line))
        .withColumn("log_level", parts.log_level(line, col("ts_utc")))
        .withColumn("message", parts.log_message(line, col("log_level")))
    )
    return parsed_df.select(
        *(name for name in parsed_df.columns if name != "line_text"), line
    )
