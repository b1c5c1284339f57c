"""Incrementally refresh a stored extract.

Cursor-based polling never resends a visit, so late-arriving records would never reach the
consumer. This job finds the documents affected by new rows and rebuilds only those.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from chartspark.functions.clinical import is_current_allergy, is_state_insured
from chartspark.functions.clock import local_timestamp_literal
from chartspark.operators.charts import SELECTION_KEYS, load_charts
from chartspark.operators.documents import build_documents, document_schema
from chartspark.operators.exams import (
    ORDER_ITEM_KEYS,
    rename_to_order_key,
    filter_active_lab_orders,
)
from chartspark.operators.skew import salted_join
from chartspark.plans.extract.documents import (
    load_extract_charts,
    filter_extractable_visits,
)
from chartspark.profiles import EXTRACT
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import BatchedOutputTable, resolve_output_folder
from chartspark.sources.scratch import materialize
from chartspark.sources.upserts import BATCH_NO, UpsertTable

# Source relations that have a recorded_at timestamp.
_TIMESTAMPED_RELATIONS = ("visits", "chart_entries", "exam_orders", "lab_results")


def refresh_document_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2026-09-01 00:00:00",
) -> DataFrame:
    """Merge rows recorded since ``cutoff`` into the document store and return the full store.

    change_type marks each document as inserted, updated or unchanged by this run. A missing store
    is first bootstrapped from the rows before the cutoff, so a consumer that took a full extract
    at the cutoff can also tell exactly which documents to refetch.
    """
    hospital = Hospital.at(spark, source)
    is_new = col("recorded_at") >= local_timestamp_literal(
        datetime.fromisoformat(cutoff)
    )
    store = open_document_store(spark, resolve_output_folder(spark, output))
    if store.last_batch() is None:
        baseline_tables = {
            name: hospital[name].where(~is_new) for name in _TIMESTAMPED_RELATIONS
        }
        build_store(store, hospital.with_tables(**baseline_tables))
    current_batch = merge_into_store(store, hospital, is_new)
    change_type = when(col(BATCH_NO) == current_batch, col("change_type")).otherwise(
        "unchanged"
    )
    return store.read().withColumn("change_type", change_type).drop(BATCH_NO)


def build_store(store: UpsertTable, hospital: Hospital) -> None:
    documents = build_documents(load_extract_charts(hospital), EXTRACT)
    store.write(0, documents.withColumn("change_type", lit("inserted")))


def merge_into_store(store: UpsertTable, hospital: Hospital, is_new: Column) -> int:
    """Upsert the documents changed by the new rows and return the batch number.

    The merge is idempotent: treating extra rows as new only costs time, so runs can be repeated
    or cover overlapping time ranges.
    """
    affected = materialize(find_affected_visits(hospital, is_new), "affected")
    rebuilt = build_documents(load_charts(hospital, affected), EXTRACT)
    batch_no = store.last_batch() + 1
    store.write(
        batch_no,
        _detect_changes(rebuilt, store.read().join(affected, "visit_id", "left_semi")),
    )
    return batch_no


def open_document_store(spark: SparkSession, folder: str) -> UpsertTable:
    schema = document_schema(EXTRACT).add("change_type", "string")
    return UpsertTable(
        BatchedOutputTable(spark, f"{folder}/store"), schema, ["visit_id"]
    )


def find_affected_visits(hospital: Hospital, is_new: Column) -> DataFrame:
    """Find the visits whose documents may be created or changed by new rows.

    Besides a row's own visit, a new state-insured visit affects all visits in its registration, a
    new allergy affects all of the patient's visits, and a new result affects its order's visit.
    """
    visits = hospital["visits"]
    new_visits, entries, orders, results = (
        hospital[name].where(is_new) for name in _TIMESTAMPED_RELATIONS
    )

    def semi_join(df: DataFrame, new_rows: DataFrame, *join_keys: str) -> DataFrame:
        new_keys = new_rows.select(*join_keys).distinct()
        return salted_join(df, new_keys, join_keys, "left_semi", spread_by="visit_id")

    affected_dfs = [
        new_visits,
        entries,
        orders,
        semi_join(
            visits,
            new_visits.where(is_state_insured(hospital.codes)),
            "registration_no",
        ),
        semi_join(visits, entries.where(is_current_allergy()), "mrn"),
        semi_join(
            filter_active_lab_orders(hospital["exam_orders"]),
            rename_to_order_key(results),
            *ORDER_ITEM_KEYS,
        ),
    ]
    visit_ids = reduce(
        DataFrame.union, (df.select("visit_id") for df in affected_dfs)
    ).distinct()
    candidates = filter_extractable_visits(visits, hospital).select(*SELECTION_KEYS)
    return candidates.join(visit_ids, "visit_id", "left_semi")


def _detect_changes(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    document = struct(*rebuilt.columns)
    change_type = when(isnull("old"), "inserted").otherwise("updated")
    return (
        rebuilt.join(
            stored.select("visit_id", document.alias("old")), "visit_id", "left"
        )
        .where(~document.eqNullSafe(col("old")))
        .select(*rebuilt.columns, change_type.alias("change_type"))
    )
