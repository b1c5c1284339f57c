"""Build charts for many lots (batches) of visits in a single pass over the source tables.

A separate lookup per lot would rescan every table that is not sorted by visit, which is quadratic
in the size of the hospital's data. Instead, each source row is written to the partition of every
lot that needs it, and each lot then reads only its own partitions.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.types import StructType

from chartspark.functions.clinical import is_kind, is_valid_visit
from chartspark.operators import charts
from chartspark.operators.skew import join_aggregate, paired_join
from chartspark.session import run_concurrently
from chartspark.sources.folders import escape_glob, find
from chartspark.sources.hospital import Hospital
from chartspark.sources.layouts import Lookup
from chartspark.sources.scratch import new_scratch_folder

LOT = "lot"

# Each task may write one file per lot up to this limit; with more lots, rows are shuffled first.
_MAX_OPEN_LOTS = 16
# Sized so that all open files together buffer no more than one default Parquet row group.
_ROW_GROUP_BYTES = (128 << 20) // _MAX_OPEN_LOTS
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Dealt:
    """A scratch Parquet table partitioned by ``lot``."""

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame, label: str, gather: bool = True) -> "Dealt":
        folder = new_scratch_folder(df.sparkSession, label)
        output_df = df.hint("rebalance", LOT) if gather else df
        options = {} if gather else {"parquet.block.size": _ROW_GROUP_BYTES}
        output_df.write.options(**options).partitionBy(LOT).parquet(folder)
        return cls(df.sparkSession, folder, df.schema)

    def whole(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def lot(self, lot_number: int) -> DataFrame:
        """Read one lot's partition without listing the other partitions."""
        paths = map(escape_glob, find(self.spark, self.folder, f"{LOT}={lot_number}"))
        return self.spark.read.schema(self.schema).parquet(*paths).drop(LOT)


@dataclass(frozen=True)
class ChartLots:
    """Selected visits and the chart lookup rows for their documents, partitioned by lot."""

    hospital: Hospital
    visits: Dealt
    parts: dict[Lookup, Dealt]

    @classmethod
    def deal(cls, hospital: Hospital, selection: DataFrame) -> "ChartLots":
        """Partition the selected visits and their chart data by lot.

        ``selection`` is a materialized table of visit_id and ``lot``; its columns are added to
        the visits.
        """
        with _use_concurrent_writers(hospital.spark):
            return cls._dealt(hospital, selection)

    @classmethod
    def _dealt(cls, hospital: Hospital, selection: DataFrame) -> "ChartLots":
        lot_expr = _lot_by_visit_id(selection)
        selected_df = hospital["visits"].join(selection, "visit_id")
        visits = Dealt.of(selected_df, "visits", gather=lot_expr is None)
        valid_visits_df = visits.whole().where(is_valid_visit(hospital.codes))
        tables: dict[Lookup, Dealt] = {}

        def partition_lookups(keys_by_lookup: dict[Lookup, DataFrame]) -> None:
            jobs = (
                lambda item=item: _partition_by_lot(hospital, *item, lot_expr)
                for item in keys_by_lookup.items()
            )
            tables.update(zip(keys_by_lookup, run_concurrently(hospital.spark, *jobs)))

        direct_lookups = charts.ENTRIES, charts.ALLERGIES, charts.PAYERS, charts.ORDERS
        partition_lookups(
            {
                lookup: valid_visits_df.select(lookup.key, LOT)
                for lookup in direct_lookups
            }
        )
        orders_df = tables[charts.ORDERS].whole()
        transactions_df = orders_df.select(
            col("transaction_id").alias(charts.RESULTS.key), LOT
        )
        partition_lookups(
            {charts.RESULTS: transactions_df, charts.REPORTS: transactions_df}
        )
        headers_df = (
            tables[charts.ENTRIES].whole().where(is_kind(*charts.ENTRIES_WITH_LINES))
        )
        reports_df = (
            tables[charts.REPORTS].whole().select("result_id", lit("imaging"), LOT)
        )
        parents_df = headers_df.select(
            col("entry_id").alias("parent_id"), "kind", LOT
        ).union(reports_df)
        partition_lookups({charts.LINES: parents_df})
        return cls(hospital, visits, tables)

    def charts(self, lot: int, max_visits: int) -> charts.Charts:
        """Return the charts of the lot's valid visits, whose count is at most ``max_visits``."""
        lookup_dfs = {lookup: table.lot(lot) for lookup, table in self.parts.items()}
        entries_df = lookup_dfs[charts.ENTRIES].unionByName(
            lookup_dfs.pop(charts.ALLERGIES), True
        )
        lot_hospital = charts.replace_relations(
            self.hospital, lookup_dfs | {charts.ENTRIES: entries_df}
        )
        valid_visits_df = self.visits.lot(lot).where(
            is_valid_visit(self.hospital.codes)
        )
        return charts.Charts(lot_hospital, valid_visits_df, max_visits)


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so a task keeps one file open per lot.

    Otherwise Spark first sorts all of the task's rows by lot, uncompressed, and spills them.
    """
    previous_value = spark.conf.get(_MAX_WRITERS_CONF, None)
    # Add one because Spark falls back to sorting as soon as it reaches the limit.
    spark.conf.set(_MAX_WRITERS_CONF, _MAX_OPEN_LOTS + 1)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_WRITERS_CONF)
        else:
            spark.conf.set(_MAX_WRITERS_CONF, previous_value)


def _lot_by_visit_id(selection: DataFrame) -> Column | None:
    """Return an expression that maps visit_id to its lot.

    Returns None unless there are 1 to ``_MAX_OPEN_LOTS`` lots with non-overlapping id ranges.
    """
    bounds_df = selection.groupBy(LOT).agg(F.min("visit_id"), F.max("visit_id"))
    lot_ranges = (
        bounds_df.toDF(LOT, "low", "high").orderBy("low").take(_MAX_OPEN_LOTS + 1)
    )
    if not 0 < len(lot_ranges) <= _MAX_OPEN_LOTS or any(
        a.high >= b.low for a, b in pairwise(lot_ranges)
    ):
        return None
    cases = (
        when(col("visit_id").between(low, high), lot) for lot, low, high in lot_ranges
    )
    return coalesce(*cases).cast(selection.schema[LOT].dataType)


def _partition_by_lot(
    hospital: Hospital, lookup: Lookup, lot_keys: DataFrame, lot_expr: Column | None
) -> Dealt:
    df = lookup.derive(hospital[lookup.relation], hospital.codes)
    join_keys = lot_keys.drop(LOT).columns
    if lot_expr is not None and join_keys == ["visit_id"]:
        # Rows of cancelled or unknown visits within a range pass this filter but never join later.
        assigned_df = df.withColumn(LOT, lot_expr).where(isnotnull(LOT))
    elif lookup == charts.ALLERGIES:
        # Both sides are skewed: a catch-all record has many allergies and visits in every lot.
        assigned_df = paired_join(df, lot_keys.dropna().distinct(), join_keys)
    else:
        assigned_df = join_aggregate(df, lot_keys.distinct(), join_keys, "inner")
    return Dealt.of(assigned_df, lookup.name, gather=lot_expr is None)
