"""Maintain the settings table from a stream of requests that may arrive arbitrarily late.

A late request can change the outcome of every later request for its key, so the current row alone
is not enough. All changes are therefore journaled, and each batch replays only the affected keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartspark.functions.requests import (
    SETTING_WRITE_ENDPOINTS,
    targets_endpoint,
    setting_key_error,
)
from chartspark.operators.keyed_changes import apply_outcomes, replay_changes
from chartspark.plans.gateway.lookups import SETTING_KEY
from chartspark.plans.gateway.settings import CALL_ORDER, requests_to_changes
from chartspark.sources.outputs import BatchedOutputTable
from chartspark.sources.schemas import BOOLEAN, ID, columns, get_schema
from chartspark.sources.upserts import Journal, UpsertTable
from chartspark.streaming.runner import build_foreach_batch_writer, start

_COLUMNS = (*SETTING_KEY, "parameter_value", "request_id")


def merge_settings_stream(
    settings: DataFrame, requests: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Merge the stream's inserts, updates and deletes into a table initialized from ``settings``."""
    spark = settings.sparkSession
    changes = requests_to_changes(
        requests.where(
            targets_endpoint(*SETTING_WRITE_ENDPOINTS) & setting_key_error().isNull()
        )
    )
    journal = Journal(
        BatchedOutputTable(spark, f"{output}/journal"), changes.schema, SETTING_KEY
    )
    table = _table(spark, output)
    if table.last_batch() is None:
        initial_metadata = {
            "request_id": lit(None).cast("long"),
            "is_present": lit(True),
        }
        table.write(0, settings.withColumns(initial_metadata))
    initial_snapshot = table.batches.read(get_schema("setting_parameters"), only=[0])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.append(batch_id, batch_df)
        affected_keys = batch_df.select(*SETTING_KEY).distinct()
        history = journal.rows_of(affected_keys, batch_id)
        initial_rows = initial_snapshot.join(affected_keys, SETTING_KEY, "left_semi")
        outcomes = replay_changes(initial_rows, history, SETTING_KEY, CALL_ORDER)
        merged_rows = apply_outcomes(initial_rows, outcomes, SETTING_KEY, CALL_ORDER)
        present_rows = merged_rows.select(*_COLUMNS, lit(True).alias("is_present"))
        table.write(
            batch_id + 1,
            affected_keys.join(present_rows, SETTING_KEY, "left").fillna(False),
        )

    return start(build_foreach_batch_writer(changes, merge_batch), output, every)


def read_settings(spark: SparkSession, output: str) -> DataFrame:
    """Read the current settings; request_id is the request that last changed a row, if any."""
    return _table(spark, output).read().where("is_present").select(*_COLUMNS)


def _table(spark: SparkSession, output: str) -> UpsertTable:
    metadata_fields = columns(request_id=ID, is_present=BOOLEAN)
    schema = StructType([*get_schema("setting_parameters"), *metadata_fields])
    return UpsertTable(
        BatchedOutputTable(spark, f"{output}/settings"), schema, SETTING_KEY
    )
