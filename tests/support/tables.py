"""Builders for small hospital test datasets. All people, records and log lines are synthetic."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chartspark.operators.id_sets import MAX_LISTED_IDS_CONF
from chartspark.operators.skew import HOT_KEY_ROWS_CONF
from chartspark.sources.schemas import RELATION_SCHEMAS

HELD, CANCELLED = "X020^001", "X020^006"
DEFAULT_TIMESTAMP = datetime(2026, 1, 1)

# Force large-scale code paths on small tables: hot keys, multiple tasks and no broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "3",
    MAX_LISTED_IDS_CONF: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_table(path: Path, relation: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the relation's schema, filling omitted columns with null."""
    schema = to_arrow_schema(RELATION_SCHEMAS[relation])
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"{relation} has no columns {unknown_columns}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_hospital_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every relation to ``folder`` and return its path. Omitted relations are empty."""
    for relation in RELATION_SCHEMAS:
        write_table(folder / f"{relation}.parquet", relation, tables.get(relation, []))
    return str(folder)


def write_log(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def visit(visit_id: int, **fields) -> dict:
    defaults = {"mrn": 7, "visit_date": date(2026, 1, 2), "gc_visit_status": HELD}
    return {
        "visit_id": visit_id,
        "recorded_at": DEFAULT_TIMESTAMP,
        **defaults,
        **fields,
    }


def make_entry(kind: str, entry_id: int = 1, **fields) -> dict:
    defaults = {"visit_id": 1, "mrn": 7, "is_deleted": False}
    return {
        "kind": kind,
        "entry_id": entry_id,
        "recorded_at": DEFAULT_TIMESTAMP,
        **defaults,
        **fields,
    }


def make_line(kind: str, parent_id: int = 1, **fields) -> dict:
    return {"kind": kind, "parent_id": parent_id, "is_deleted": False, **fields}


def order(kind: str, transaction_id: int = 1, **fields) -> dict:
    defaults = {"item_id": 1, "visit_id": 1, "mrn": 7, "is_deleted": False}
    return {
        "kind": kind,
        "transaction_id": transaction_id,
        "recorded_at": DEFAULT_TIMESTAMP,
        **defaults,
        **fields,
    }


def result(transaction_id: int = 1, **fields) -> dict:
    return {
        "charge_transaction_id": transaction_id,
        "item_id": 1,
        "recorded_at": DEFAULT_TIMESTAMP,
        **fields,
    }


def make_request(request_id: int, endpoint: str, **fields) -> dict:
    return {
        "request_id": request_id,
        "endpoint": endpoint,
        "received_at": DEFAULT_TIMESTAMP,
        **fields,
    }


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows read from files, from Spark's stage metrics."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_write_stage_memory(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the peak execution memory, in bytes, of each write stage that reads no shuffle."""
    write_stages = (
        stage
        for stage in _collect_stage_metrics(spark, action)
        if stage.outputRecords()
    )
    return [
        stage.peakExecutionMemory()
        for stage in write_stages
        if not stage.shuffleReadRecords()
    ]


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(0, 1, 1, 1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    start_id = run_marker_stage()
    _ = action()
    end_id = run_marker_stage()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, range(start_id + 1, end_id)
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
