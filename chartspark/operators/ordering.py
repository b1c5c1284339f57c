"""Skew-tolerant window operations, such as row numbers and last-value lookups.

A plain window sorts each group in one task. Here the rows of hot groups are instead
range-partitioned into evenly sized blocks. Each block is its own window partition, and one summary
row per block carries the count or the last value across block boundaries.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from chartspark.operators.skew import find_hot_buckets, key_bucket
from chartspark.sources.scratch import materialize

SortOrder = Sequence[Column | str]
# Maps column names to aggregates that can merge their own partial results: sum, min or max.
Combiners = Mapping[str, Callable[[Column], Column]]

_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"
_PAIRWISE_COMBINERS = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over groups that each fit in a single task."""

    keys: Sequence[str]
    order: SortOrder

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumn(name, row_number().over(window).cast("long"))

    def look_back(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` of the group's preceding rows, in ascending order."""
        window = _preceding_rows_window(self.keys, self.order)
        return df.withColumn(name, last(value, ignorenulls=True).over(window))

    def highest_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` of the group's preceding rows."""
        return df.withColumn(
            name, F.max(value).over(_preceding_rows_window(self.keys, self.order))
        )

    def accumulate(self, df: DataFrame, combiners: Combiners) -> DataFrame:
        """Replace each given column with its running aggregate, including the current row."""
        window = _preceding_rows_window(self.keys, self.order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.withColumns({c: f(col(c)).over(window) for c, f in combiners.items()})


class _BlockedGroups(OrderedGroups):
    """The same window operations for groups that are split into numbered blocks."""

    def number(self, df: DataFrame, name: str) -> DataFrame:
        partial_df = self._blocks().number(df, name)
        joined_df = self._with_carry(partial_df, df, count("*"), F.sum(_CARRY_COLUMN))
        return joined_df.withColumn(
            name, col(name) + coalesce(_CARRY_COLUMN, lit(0))
        ).drop(_CARRY_COLUMN)

    def look_back(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        partial_df = self._blocks().look_back(df, name, value)
        last_value = max_by(value, when(value.isNotNull(), struct(*self.order)))
        joined_df = self._with_carry(
            partial_df, df, last_value, last(_CARRY_COLUMN, ignorenulls=True)
        )
        return joined_df.withColumn(name, coalesce(name, _CARRY_COLUMN)).drop(
            _CARRY_COLUMN
        )

    def highest_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        partial_df = self._blocks().highest_before(df, name, value)
        joined_df = self._with_carry(partial_df, df, F.max(value), F.max(_CARRY_COLUMN))
        return joined_df.withColumn(name, greatest(name, _CARRY_COLUMN)).drop(
            _CARRY_COLUMN
        )

    def accumulate(self, df: DataFrame, combiners: Combiners) -> DataFrame:
        totals_df = self._blocks().accumulate(df, combiners)
        for name, combine in combiners.items():
            value, carry = col(name), col(_CARRY_COLUMN)
            joined_df = self._with_carry(totals_df, df, combine(value), combine(carry))
            totals_df = joined_df.withColumn(
                name, _PAIRWISE_COMBINERS[combine](value, carry)
            ).drop(_CARRY_COLUMN)
        return totals_df

    def _blocks(self) -> OrderedGroups:
        return OrderedGroups([*self.keys, _BLOCK_COLUMN], self.order)

    def _with_carry(
        self,
        partial_df: DataFrame,
        df: DataFrame,
        block_agg: Column,
        cross_block_agg: Column,
    ) -> DataFrame:
        join_key = struct(*self.keys, _BLOCK_COLUMN)
        carry_df = (
            df.groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(block_agg.alias(_CARRY_COLUMN))
            .withColumn(
                _CARRY_COLUMN,
                cross_block_agg.over(
                    _preceding_rows_window(self.keys, [_BLOCK_COLUMN])
                ),
            )
            .where(isnotnull(_CARRY_COLUMN))
            .select(join_key.alias("_piece"), _CARRY_COLUMN)
        )
        # Only a block's first group can start in an earlier block, so the broadcast has at most
        # one row per block.
        return partial_df.join(
            broadcast(carry_df), join_key == col("_piece"), "left"
        ).drop("_piece")


def apply_ordered_steps(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    steps: Callable[[DataFrame, OrderedGroups], DataFrame],
    hot_buckets: Collection[int] | None = None,
) -> DataFrame:
    """Run order-dependent ``steps`` on every group; only duplicate rows may tie in ``order``.

    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    ``hot_buckets`` are detected from the data unless provided.
    """
    hot_buckets = find_hot_buckets(df, keys) if hot_buckets is None else hot_buckets
    if not hot_buckets:
        return steps(df, OrderedGroups(keys, order))
    is_hot = key_bucket(keys).isin(*hot_buckets)
    # Range boundaries are sampled, so materialize the result to give every read the same blocks.
    partitioned_df = df.where(is_hot).repartitionByRange(*keys, *order)
    blocks_df = materialize(
        partitioned_df.withColumn(_BLOCK_COLUMN, spark_partition_id()), "blocks"
    )
    hot_result_df = steps(blocks_df, _BlockedGroups(keys, order)).drop(_BLOCK_COLUMN)
    return steps(df.where(~is_hot), OrderedGroups(keys, order)).unionByName(
        hot_result_df
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    hot_buckets: Collection[int] | None = None,
) -> DataFrame:
    """Number each group's rows from 1; without keys, the whole table is one group."""
    return apply_ordered_steps(
        df,
        keys,
        order,
        lambda subset_df, groups: groups.number(subset_df, name),
        hot_buckets,
    )


def compute_running_totals(df: DataFrame, order: SortOrder, *names: str) -> DataFrame:
    """Replace the named columns with their cumulative sums over the whole table."""
    combiners = dict.fromkeys(names, F.sum)
    return apply_ordered_steps(
        df, [], order, lambda subset_df, groups: groups.accumulate(subset_df, combiners)
    )


def look_back(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows of each row's group."""
    return apply_ordered_steps(
        df,
        keys,
        order,
        lambda subset_df, groups: groups.look_back(subset_df, name, value),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_column``.

    Up to its window group limit threshold, Spark prunes every group before the shuffle, so a hot
    group shuffles only ``n`` rows per task. Larger values of ``n`` fall back to ``number_rows``.
    """
    if n < 1:
        raise ValueError(f"the number of rows to keep must be positive, not {n}")
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked_df = df.withColumn(rank_column, row_number().over(window))
    else:
        ranked_df = number_rows(df, keys, order, rank_column)
    return ranked_df.where(col(rank_column) <= n).withColumn(
        rank_column, col(rank_column).cast("int")
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
