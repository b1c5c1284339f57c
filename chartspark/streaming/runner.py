"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartspark.sources.appends import AppendTable
from chartspark.sources.files import reader_options
from chartspark.sources.schemas import get_schema
from chartspark.sources.scratch import materialize, scratch_step

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    relation: str,
    folder: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive under ``folder`` using the relation's declared schema."""
    reader = spark.readStream.options(
        **reader_options(file_format), recursiveFileLookup="true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, file_format, get_schema(relation))


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start the query, checkpointing under ``output`` so both are moved or deleted together."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_layout(
    spark: SparkSession, partitions: int | None, on_disk: bool = False
) -> Iterator[None]:
    """Configure the state store for queries started in this block.

    The number of state partitions (by default the session's shuffle partitions) is fixed at the
    first start, and each partition adds overhead to every batch. State store settings already set
    on the session take precedence. A query copies its config at startup, so the original values are
    restored on exit.
    """
    state_store_conf = _ROCKSDB_STATE_STORE_CONF if on_disk else {}
    overrides = {
        name: value
        for name, value in state_store_conf.items()
        if spark.conf.get(name, None) is None
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_append_writer(df: DataFrame, table: AppendTable) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to ``table`` exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.append(batch_id, batch_df):
            # A replayed batch adds no rows, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return df.writeStream.foreachBatch(append_batch)


def build_foreach_batch_writer(
    df: DataFrame, batch_handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to a handler, which must be idempotent.

    The batch is materialized first, so the handler can read it repeatedly, with accurate size
    statistics and under the caller's session config instead of the stream's. Scratch tables are
    deleted after each batch.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_step(spark):
            batch_handler(materialize(batch_df, "batch", spark), batch_id)

    return df.writeStream.foreachBatch(process_batch)
