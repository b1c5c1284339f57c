"""Aggregate over the intervals that contain each span, without a range join.

Containment (starts no later and ends no earlier) is a two-dimensional dominance query. As in a
Fenwick tree, the starts up to any position decompose into aligned blocks, one per set bit. Within
a block only the ends matter, so a running aggregate ordered by end resolves all spans in one pass.
The cost is the row count times the logarithm of the largest position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    when,
)

from chartspark.operators.ordering import Combiners, apply_ordered_steps
from chartspark.operators.skew import salted_join
from chartspark.sources.scratch import materialize

_BOUND_COLUMNS = ["first", "last"]


def aggregate_containing_intervals(
    spans: DataFrame, intervals: DataFrame, combiners: Combiners
) -> DataFrame:
    """Aggregate the intervals that contain each distinct span, omitting spans that have none.

    Both DataFrames have inclusive, 1-based bounds ``first`` and ``last``.
    """
    agg_exprs = [combine(col(name)).alias(name) for name, combine in combiners.items()]
    (max_start,) = spans.agg(F.max("first")).first()
    levels = range((max_start or 1).bit_length())

    def explode_blocks(position: Column, bit: int) -> Column:
        """Emit a block, keyed by its end, for each level where ``position`` has this bit value."""
        block_ends = {
            n: shiftleft(shiftright(position, n).bitwiseOR(1), n) for n in levels
        }
        matching_blocks = (
            when(bit_get(position, lit(n)) == bit, end) for n, end in block_ends.items()
        )
        return explode(array_compact(array(*matching_blocks)))

    interval_blocks = intervals.withColumn("block", explode_blocks(col("first") - 1, 0))
    interval_aggs = materialize(
        interval_blocks.groupBy("block", "last").agg(*agg_exprs), "intervals"
    )
    span_blocks = (
        spans.select(*_BOUND_COLUMNS)
        .distinct()
        .withColumn("block", explode_blocks(col("first"), 1))
    )
    nonempty_blocks = interval_aggs.select("block").distinct()
    matched_spans = salted_join(
        span_blocks, nonempty_blocks, ["block"], "left_semi", spread_by="first"
    )
    # Interval rows have a null ``first``, so they sort before spans with the same ``last``.
    events = materialize(
        interval_aggs.unionByName(matched_spans, allowMissingColumns=True), "events"
    )
    sort_order = [desc("last"), "first"]
    running_aggs = apply_ordered_steps(
        events, ["block"], sort_order, lambda df, g: g.accumulate(df, combiners)
    )
    span_aggs = (
        running_aggs.where(isnotnull("first")).groupBy(*_BOUND_COLUMNS).agg(*agg_exprs)
    )
    return span_aggs.dropna("all", subset=list(combiners))
