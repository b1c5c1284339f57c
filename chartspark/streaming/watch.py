"""Entry points for streaming jobs that watch folders for incoming Parquet files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartspark.sources.hospital import Hospital, Source
from chartspark.streaming.alerts import start_lab_alerts
from chartspark.streaming.documents import (
    answer_arriving_requests,
    extract_arriving_visits,
)
from chartspark.streaming.logs import count_log_levels
from chartspark.streaming.runner import read_file_stream
from chartspark.streaming.settings import merge_settings_stream


def watch_visits(
    spark: SparkSession,
    source: Source,
    arrivals: str,
    output: str,
    every: str | None = None,
    sorted_source: bool = False,
) -> StreamingQuery:
    """Build a document for each incoming visit.

    The output stores a copy of the clinical tables sorted by key, unless ``sorted_source``
    indicates that the source is already sorted.
    """
    visits = read_file_stream(spark, "visits", arrivals)
    return extract_arriving_visits(
        Hospital.at(spark, source), visits, output, every, sorted_source
    )


def watch_history_requests(
    spark: SparkSession,
    source: Source,
    arrivals: str,
    output: str,
    every: str | None = None,
    sorted_source: bool = False,
) -> StreamingQuery:
    """Build a response for each incoming history request.

    The output stores indexes of names and of each person's visits. It also stores a copy of the
    visits and clinical tables sorted by key, unless ``sorted_source`` indicates that the source is
    already sorted.
    """
    hospital = Hospital.at(spark, source)
    requests = read_file_stream(spark, "api_requests", arrivals)
    return answer_arriving_requests(hospital, requests, output, every, sorted_source)


def watch_setting_changes(
    spark: SparkSession,
    source: Source,
    arrivals: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming write requests into a copy of the settings table."""
    settings = Hospital.at(spark, source)["setting_parameters"]
    requests = read_file_stream(spark, "api_requests", arrivals)
    return merge_settings_stream(settings, requests, output, every)


def watch_lab_results(
    spark: SparkSession,
    orders: str,
    results: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Emit an alert for each abnormal lab result, reading the ``orders`` and ``results`` folders."""
    orders_df = read_file_stream(spark, "exam_orders", orders)
    results_df = read_file_stream(spark, "lab_results", results)
    return start_lab_alerts(orders_df, results_df, output, every=every)


def watch_log_levels(
    spark: SparkSession, arrivals: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Count incoming log lines per service, ten-minute window and log level."""
    return count_log_levels(
        read_file_stream(spark, "service_logs", arrivals), output, every=every
    )
