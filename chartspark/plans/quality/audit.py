"""Audit orphaned, mismatched and duplicate rows, which silently drop or repeat document content."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from chartspark.functions.clinical import is_kind
from chartspark.operators.skew import join_aggregate
from chartspark.sources.files import FULL_TIMESTAMPS
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output
from chartspark.sources.schemas import get_schema
from chartspark.sources.scratch import materialize


@dataclass(frozen=True)
class _Audit:
    """Integrity checks for one table. Each counts the failing source rows per row of ``facts``."""

    relation: str
    facts: DataFrame
    checks: Mapping[str, Column]

    def offending_rows(self) -> DataFrame:
        row = struct(*get_schema(self.relation).names)
        counts = array(*(count.cast("long") for count in self.checks.values()))
        counts_by_check = map_from_arrays(lit(list(self.checks)), counts)
        return (
            self.facts.where(array_max(counts) > 0)
            .select(
                explode(counts_by_check).alias("check_name", "copies"),
                lit(self.relation).alias("relation"),
                to_json(row, FULL_TIMESTAMPS).alias("row"),
            )
            .where(col("copies") > 0)
        )

    def size_per_check(self, hospital: Hospital) -> DataFrame:
        row_count = hospital[self.relation].agg(F.count("*").alias("table_rows"))
        return row_count.select(
            explode(lit(list(self.checks))).alias("check_name"), "table_rows"
        )


def source_integrity_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the rows that fail each of eight checks, and write them to ``offending_rows``.

    That table holds the check name, number of failing copies, source table and full row as JSON.
    """
    hospital = Hospital.at(spark, source)
    audits = [
        build(hospital)
        for build in (
            _audit_visits,
            _entries,
            _audit_orders,
            _audit_results,
            _audit_lines,
        )
    ]
    failed_rows = reduce(DataFrame.union, (audit.offending_rows() for audit in audits))
    published = Output.under(spark, output, "offending_rows").publish(failed_rows)
    failure_counts = published.groupBy("check_name").agg(
        F.sum("copies").alias("bad_rows")
    )
    row_counts = reduce(
        DataFrame.union, (audit.size_per_check(hospital) for audit in audits)
    )
    return row_counts.join(failure_counts, "check_name", "left").fillna({"bad_rows": 0})


def _audit_visits(hospital: Hospital) -> _Audit:
    parent_keys = hospital["registrations"].select("registration_id")
    return _audit_orphans(hospital, "visits", parent_keys, "visit_without_registration")


def _entries(hospital: Hospital) -> _Audit:
    """Audit chart entries. Clinical text is most of the data, so fetch it for failing rows only."""
    entries = hospital["chart_entries"]
    key_cols = ["kind", "entry_id"]
    records = _join_visits(
        entries.groupBy(*key_cols, "visit_id", "mrn").count(), hospital
    )
    row_count = col("count")
    checks = {
        name: when(is_invalid, row_count)
        for name, is_invalid in _build_visit_reference_checks("entry").items()
    }
    checks["repeated_entry"] = row_count - 1
    failed_keys = records.where(greatest(*checks.values()) > 0).select(
        *key_cols, "count", "visit"
    )
    failed_rows = entries.join(
        materialize(failed_keys, "offenders"), key_cols
    ).distinct()
    return _Audit("chart_entries", failed_rows, checks)


def _audit_orders(hospital: Hospital) -> _Audit:
    orders = _join_visits(hospital["exam_orders"], hospital)
    return _Audit("exam_orders", orders, _build_visit_reference_checks("order"))


def _audit_results(hospital: Hospital) -> _Audit:
    orders = hospital["exam_orders"].where(is_kind("lab"))
    parent_keys = orders.select(
        col("transaction_id").alias("charge_transaction_id"), "item_id"
    )
    return _audit_orphans(hospital, "lab_results", parent_keys, "result_without_order")


def _audit_lines(hospital: Hospital) -> _Audit:
    entries = (
        hospital["chart_entries"].where(~is_kind("imaging")).select("entry_id", "kind")
    )
    reports = hospital["imaging_headers"].select("result_id", lit("imaging"))
    parent_keys = entries.union(reports).toDF("parent_id", "kind")
    return _audit_orphans(hospital, "detail_lines", parent_keys, "line_without_header")


def _audit_orphans(
    hospital: Hospital, table_name: str, parent_keys: DataFrame, check_name: str
) -> _Audit:
    orphans = join_aggregate(
        hospital[table_name], parent_keys.distinct(), parent_keys.columns, "left_anti"
    )
    return _Audit(table_name, orphans, {check_name: lit(1)})


def _join_visits(records: DataFrame, hospital: Hospital) -> DataFrame:
    visits = hospital["visits"].select("visit_id", struct("mrn").alias("visit"))
    return records.join(visits, "visit_id", "left")


def _build_visit_reference_checks(record_type: str) -> dict[str, Column]:
    return {
        f"{record_type}_without_visit": isnotnull("visit_id") & isnull("visit"),
        f"{record_type}_mrn_mismatch": col("mrn") != col("visit.mrn"),
    }
