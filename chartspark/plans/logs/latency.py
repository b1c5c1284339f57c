"""Gateway latency metrics, computed from the log line written for each request."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, regexp_extract, when

from chartspark.operators.logs import parse_log_lines
from chartspark.plans.logs.reports import load_log_lines
from chartspark.sources.hospital import Source

_LATENCY_PATTERN = r"^answered (\S+) in (\d{1,9}) ms"
_PERCENTILES = (50, 95, 99)


def endpoint_latency(
    spark: SparkSession, source: Source, from_files: bool = False
) -> DataFrame:
    """Return request counts and exact latency percentiles per service, endpoint and UTC day.

    Percentiles use the nearest-rank method. Requests are pre-aggregated into a per-millisecond
    histogram, so a high-traffic endpoint does not skew the window sort.
    """
    lines = parse_log_lines(load_log_lines(spark, source, from_files))
    group_keys = ["service", "endpoint", "day"]
    histogram = (
        lines.where(isnotnull("log_level") & col("message").rlike(_LATENCY_PATTERN))
        .groupBy(
            "service",
            regexp_extract("message", _LATENCY_PATTERN, 1).alias("endpoint"),
            col("ts_utc").cast("date").alias("day"),
            regexp_extract("message", _LATENCY_PATTERN, 2).cast("int").alias("ms"),
        )
        .count()
    )
    window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "within": F.sum("count").over(window.orderBy("ms")),
            "calls": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("within") * 100 >= col("calls") * percent
        return F.min(when(reaches_percentile, col("ms"))).alias(f"p{percent}_ms")

    return cumulative_counts.groupBy(*group_keys, "calls").agg(
        *map(percentile, _PERCENTILES), F.max("ms").alias("max_ms")
    )
