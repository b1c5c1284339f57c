"""Ingest completed log files as they are shipped, and monitor log volume and error rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from chartspark.functions.log_lines import LEVELS
from chartspark.operators.logs import PARSED_COLUMNS, parse_log_lines
from chartspark.sources.appends import AppendTable
from chartspark.sources.log_files import stream_log_lines
from chartspark.sources.outputs import BatchedOutputTable
from chartspark.sources.schemas import ID, TIMESTAMP_NTZ, TEXT, columns
from chartspark.sources.upserts import BATCH_NO, UpsertTable
from chartspark.streaming.runner import build_append_writer, start, state_layout

_SHIPPED_SCHEMA = columns(host_name=TEXT, file_name=TEXT, **PARSED_COLUMNS)
_LEVEL_COUNT_COLUMNS = {level: f"{level.lower()}_count" for level in LEVELS}
_COUNTS_SCHEMA = columns(
    service=TEXT,
    window_start=TIMESTAMP_NTZ,
    **dict.fromkeys(_LEVEL_COUNT_COLUMNS.values(), ID),
    error_share=DoubleType(),
)


def load_shipped_logs(
    spark: SparkSession,
    folder: str,
    output: str,
    services: Sequence[str] | None = None,
    stream: str = "both",
    every: str | None = None,
) -> StreamingQuery:
    """Parse and append each complete log file that arrives under ``folder`` exactly once.

    Files must not be modified or renamed after they arrive. For files that are, use ``follow_logs``.
    """
    lines = parse_log_lines(stream_log_lines(spark, folder, services, stream))
    return start(
        build_append_writer(lines, AppendTable(spark, f"{output}/lines")), output, every
    )


def read_shipped_lines(spark: SparkSession, output: str) -> DataFrame:
    return AppendTable(spark, f"{output}/lines").read(_SHIPPED_SCHEMA)


def count_log_levels(
    lines: DataFrame,
    output: str,
    window: str = "10 minutes",
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a table of line counts per service, UTC window and log level.

    There is no watermark, so late lines are always counted. The state stays small because it holds
    only three counters per service and window, regardless of the number of lines and hosts.
    """
    table = _level_counts_table(lines.sparkSession, output)
    level = col("log_level")
    counts = (
        parse_log_lines(lines)
        .where(level.isNotNull())
        .groupBy("service", F.window("ts_utc", window))
        .agg(
            *(
                count_if(level == name).alias(column)
                for name, column in _LEVEL_COUNT_COLUMNS.items()
            )
        )
        .select(
            "service",
            col("window.start").alias("window_start"),
            *_LEVEL_COUNT_COLUMNS.values(),
        )
        .withColumn(
            "error_share",
            col("error_count") / sum(map(col, _LEVEL_COUNT_COLUMNS.values())),
        )
    )
    update_writer = counts.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(
        lambda batch_df, batch_id: table.write(batch_id, batch_df)
    )
    with state_layout(lines.sparkSession, state_partitions):
        return start(writer, output, every)


def read_level_counts(spark: SparkSession, output: str) -> DataFrame:
    return _level_counts_table(spark, output).read().drop(BATCH_NO)


def _level_counts_table(spark: SparkSession, output: str) -> UpsertTable:
    batches = BatchedOutputTable(spark, f"{output}/counts")
    return UpsertTable(batches, _COUNTS_SCHEMA, ["service", "window_start"])
