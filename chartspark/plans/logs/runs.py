"""Sessionize service logs into runs between restarts, to help find crashes and restart loops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from chartspark.operators.logs import parse_log_lines
from chartspark.operators.ordering import apply_ordered_steps
from chartspark.plans.logs.reports import load_log_lines
from chartspark.sources.hospital import Source
from chartspark.sources.scratch import materialize

_SERVICE_KEYS = ["host_name", "service"]
_RUN_KEYS = [*_SERVICE_KEYS, "run_no"]
_RUN_AGGREGATES = {"event_count": F.sum, "error_count": F.sum, "last_error": F.max}


def service_run_history(
    spark: SparkSession,
    source: Source,
    start_message: str = "ready on ",
    from_files: bool = False,
) -> DataFrame:
    """Return one row per host, service and run, with its timestamps, counts and last error.

    An event is a line with a timestamp and log level, from any of the service's files. A run lasts
    from an INFO event that begins with ``start_message`` until the next such event. Earlier events
    belong to run 0, which has no start time. Ties for the last error are broken by taking the
    greatest file name and line number.
    """
    events = parse_log_lines(load_log_lines(spark, source, from_files)).dropna(
        subset="log_level"
    )
    level = col("log_level")
    event_time = col("ts_utc")
    is_error = level == "ERROR"
    is_run_start = (level == "INFO") & col("message").startswith(start_message)
    error = when(is_error, struct(event_time, "file_name", "line_no", "message"))
    timestamp_stats = events.groupBy(*_SERVICE_KEYS, event_time).agg(
        F.max(is_run_start).alias("starts"),
        count("*").alias("event_count"),
        count_if(is_error).alias("error_count"),
        F.max(error).alias("last_error"),
    )
    timestamp_stats = materialize(
        timestamp_stats.withColumn("run_no", col("starts").cast("long")), "moments"
    )
    sessionized = apply_ordered_steps(
        timestamp_stats,
        _SERVICE_KEYS,
        [event_time],
        lambda df, groups: groups.accumulate(df, {"run_no": F.sum}),
    )
    runs = sessionized.groupBy(*_RUN_KEYS).agg(
        F.min(when(col("starts"), event_time)).alias("started_at"),
        F.max(event_time).alias("last_event_at"),
        *(agg_fn(name).alias(name) for name, agg_fn in _RUN_AGGREGATES.items()),
    )
    runs = materialize(runs.withColumn("last_error", col("last_error.message")), "runs")
    next_starts = runs.select(*_SERVICE_KEYS, col("run_no") - 1, "started_at").toDF(
        *_RUN_KEYS, "next_start_at"
    )
    timestamp_columns = "started_at", "next_start_at", "last_event_at"
    return runs.join(next_starts, _RUN_KEYS, "left").select(
        *_RUN_KEYS, *timestamp_columns, *_RUN_AGGREGATES
    )
