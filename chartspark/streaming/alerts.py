"""Alerts for abnormal lab results, built by joining streams of orders and results."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from chartspark.codes import Codes
from chartspark.functions.clinical import is_abnormal_result
from chartspark.operators.exams import (
    ORDER_ITEM_KEYS,
    rename_to_order_key,
    filter_active_lab_orders,
)
from chartspark.sources.appends import AppendTable
from chartspark.sources.schemas import AMOUNT, ID, TEXT, columns
from chartspark.streaming.runner import build_append_writer, start, state_layout

ALERT_SCHEMA = columns(
    transaction_id=ID,
    item_id=ID,
    visit_id=ID,
    mrn=ID,
    fraction_name=TEXT,
    result_flag=TEXT,
    metric_result_value=AMOUNT,
    text_value=TEXT,
)


def start_lab_alerts(
    orders: DataFrame,
    results: DataFrame,
    output: str,
    codes: Codes | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append one alert per abnormal result as soon as both the result and its order have arrived.

    Either side may arrive first and arbitrarily late, so the join state is never evicted. To limit
    the cost, normal results, duplicates and unused columns are dropped before the join, and the
    state is stored in RocksDB instead of on the heap.
    """
    active_orders = filter_active_lab_orders(orders).select(
        *ORDER_ITEM_KEYS, "visit_id", "mrn"
    )
    abnormal_results = (
        rename_to_order_key(results)
        .where(is_abnormal_result(codes or Codes()) & isnotnull("item_id"))
        .select(
            *ORDER_ITEM_KEYS,
            "fraction_name",
            "result_flag",
            "metric_result_value",
            "text_value",
        )
    )
    alerts = _deduplicate_stream(active_orders).join(
        _deduplicate_stream(abnormal_results), ORDER_ITEM_KEYS
    )
    writer = build_append_writer(
        alerts, AppendTable(orders.sparkSession, f"{output}/alerts")
    )
    with state_layout(orders.sparkSession, state_partitions, on_disk=True):
        return start(writer, output, every)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return AppendTable(spark, f"{output}/alerts").read(ALERT_SCHEMA)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows across the entire lifetime of the stream.

    Streaming deduplication does no partial aggregation before the shuffle, so a heavily repeated
    row would skew a single task. Deduplicating each Arrow batch first prevents that.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
