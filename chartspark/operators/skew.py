"""Skew-resistant joins that stay parallel when one key holds a large share of the rows.

Hospitals record unidentified patients under one catch-all mrn, and clients poll the same key
repeatedly. Hot keys are detected from the data, not configured, so any others are handled too.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Session config: a key with at most this many rows is never split.
HOT_KEY_ROWS_CONF = "spark.chartspark.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

_BUCKET_COUNT = 16_384
_MAX_SKEW_FACTOR = 3
_SALT_COLUMN = "_slice"


def key_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_BUCKET_COUNT)) if keys else lit(0)


def find_hot_buckets(
    df: DataFrame,
    keys: Sequence[str],
    weight_column: str | None = None,
    at_most: float = math.inf,
) -> dict[int, int]:
    """Map each skewed ``key_bucket`` value to the number of salts needed to balance it.

    Counting per hash bucket instead of per key bounds both the shuffle and the collected result
    by the fixed number of buckets. ``weight_column`` holds the number of rows each row represents.
    ``at_most`` is a known upper bound on the row count; counting is skipped if it is low enough.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if at_most <= threshold:
        return {}
    grouped = df.groupBy(key_bucket(keys).alias("bucket"))
    counts = grouped.agg(F.sum(weight_column or lit(1)).alias("count"))
    sizes = dict(counts.where(col("count") > threshold).collect())
    target_size = max(threshold, _MAX_SKEW_FACTOR * sum(sizes.values()) / _BUCKET_COUNT)
    return {
        bucket: 2 ** math.ceil(math.log2(size / target_size))
        for bucket, size in sizes.items()
        if size > target_size
    }


@dataclass(frozen=True)
class HotKeys:
    """Skew statistics, computed once and reusable for any join on these keys or a superset."""

    keys: Sequence[str]
    buckets: dict[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], at_most: float = math.inf
    ) -> "HotKeys":
        return cls(keys, find_hot_buckets(df, keys, at_most=at_most))

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: str,
    ) -> DataFrame:
        if not self.buckets:
            return df.join(other, list(on), how)
        num_salts = _salt_count(key_bucket(self.keys), self.buckets)
        salted = df.withColumn(_SALT_COLUMN, pmod(F.hash(spread_by), num_salts))
        replicated = other.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    at_most: float = math.inf,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on keys that may be skewed in ``df``.

    A hot key's rows are salted by a hash of ``spread_by``, a column that varies within the key,
    and its rows in ``other`` are replicated once per salt. Other keys are joined normally.
    The join keys must have the same types on both sides.
    """
    return HotKeys.of(df, keys, at_most).join(df, other, keys, how, spread_by)


def paired_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    Skew is measured by output pairs per key. A hot key's pairs are split into a grid of tiles,
    with each side salted along its own axis and replicated along the other. To avoid a pass over
    both sides, provide ``sizes``, whose ``pairs`` column sums to the pair count of each key.
    """
    if sizes is None:
        sides = [
            side.select(*keys, lit(side is left).alias("is_left"))
            for side in (left, right)
        ]
        pair_count = (count_if("is_left") * count_if(~col("is_left"))).alias("pairs")
        sizes = sides[0].union(sides[1]).groupBy(*keys).agg(pair_count)
    return tiled_join(left, right, keys, find_hot_buckets(sizes, keys, "pairs"))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_buckets: dict[int, int]
) -> DataFrame:
    """Perform ``paired_join`` using a precomputed ``find_hot_buckets`` result for its pairs."""
    if not hot_buckets:
        return left.join(right, list(keys))
    bucket, sides = key_bucket(keys), (left, right)
    row_counts = [
        dict(s.where(bucket.isin(*hot_buckets)).groupBy(bucket).count().collect())
        for s in sides
    ]
    heights = {
        b: _grid_height(num_tiles, row_counts[0][b], row_counts[1][b])
        for b, num_tiles in hot_buckets.items()
    }
    height = _salt_count(bucket, heights)
    width = _salt_count(
        bucket, {b: num_tiles // heights[b] for b, num_tiles in hot_buckets.items()}
    )

    def assign_tiles(
        side: DataFrame, salt_axis: tuple[str, Column], replica_axis: tuple[str, Column]
    ):
        side = side.withColumn(salt_axis[0], pmod(F.hash(*side.columns), salt_axis[1]))
        return side.withColumn(
            replica_axis[0], explode(sequence(lit(0), replica_axis[1] - 1))
        )

    row_axis = ("_row", height)
    column_axis = ("_column", width)
    joined = assign_tiles(left, row_axis, column_axis).join(
        assign_tiles(right, column_axis, row_axis), [*keys, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an aggregate on its grouping keys while preserving AQE skew join optimization.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, which
    an aggregate already partitioned by the keys does not. Wrapping a key in a no-op expression
    hides that partitioning. This needs no counting pass, so it suits rarely skewed record ids.
    """
    key = keys[0]
    return df.join(aggregated.withColumn(key, greatest(key, key)), list(keys), how)


def _grid_height(num_tiles: int, left_count: int, right_count: int) -> int:
    """Return the power-of-two height that makes tiles closest to square, minimizing replication."""
    return min(
        num_tiles,
        2 ** max(0, round(math.log2(num_tiles * left_count / right_count) / 2)),
    )


def _salt_count(bucket: Column, hot_buckets: dict[int, int]) -> Column:
    buckets_by_count = defaultdict(list)
    for bucket_id, count in hot_buckets.items():
        buckets_by_count[count].append(bucket_id)
    cases = [
        when(bucket.isin(bucket_ids), count)
        for count, bucket_ids in buckets_by_count.items()
    ]
    return coalesce(*cases, lit(1))
