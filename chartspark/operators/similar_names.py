"""Link names within an edit distance of two, without an all-pairs comparison.

Combines two exact methods. Names are first bucketed by each of their three segments, one of which
is unchanged by any two edits (Li et al., "Pass-Join", VLDB 2011), and compared within small
buckets. Names in oversized buckets, such as those of a common family name, are instead linked
through their deletion neighborhoods (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007), whose cost per name does not depend on the number of similar names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnotnull,
    levenshtein,
    lit,
    overlay,
    sequence,
    size,
    struct,
    when,
)

from chartspark.operators.ordering import top_n_per_group
from chartspark.operators.skew import join_aggregate
from chartspark.sources.scratch import materialize

MAX_EDITS = 2
MAX_BUCKET_SIZE = 16

# (how many characters shorter the other name is, segment index, shift of the segment's position)
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(MAX_EDITS + 1)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def link_similar_names(
    names: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) between the ``node`` values of similar names.

    ``names`` has one row per ``block`` and ``name``. The edges yield the same connected components
    as all same-block pairs within two edits, but may omit some of those pairs. Names must have at
    least five characters.
    """
    probe_results = materialize(
        _compare_within_buckets(names, max_bucket_size), "compared"
    )
    edges = probe_results.select(col("node").alias("a"), explode("alike").alias("b"))
    overflow_names = probe_results.where("is_crowded").select("node", "block", "name")
    return (
        edges
        if overflow_names.isEmpty()
        else edges.union(_link_by_deletions(overflow_names.distinct()))
    )


def _compare_within_buckets(names: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return matches (``alike``) and an overflow flag (``is_crowded``) per name and probed bucket."""
    index_keys = array(
        *(_bucket_key(0, segment, 0) for segment in range(MAX_EDITS + 1))
    )
    indexed_names = names.withColumn("file", explode(index_keys))
    # Keeping one member over the limit is enough to detect an oversized bucket.
    buckets = (
        top_n_per_group(indexed_names, ["file"], ["node"], max_bucket_size + 1)
        .groupBy("file")
        .agg(collect_list(struct("node", "block", "name")).alias("members"))
    )

    def is_similar(member: Column) -> Column:
        is_candidate = (member["node"] != col("node")) & (
            member["block"] == col("block")
        )
        return is_candidate & (levenshtein(member["name"], "name", MAX_EDITS) >= 0)

    probe_keys = array_distinct(array(*(_bucket_key(*probe) for probe in _PROBES)))
    probes = names.withColumn("file", explode(probe_keys))
    # Spark's size estimates ignore explode, so neither side can safely be auto-broadcast.
    probe_results = join_aggregate(
        probes.hint("merge"), buckets, ["file"], "inner"
    ).select(
        "node",
        "block",
        "name",
        (size("members") > max_bucket_size).alias("is_crowded"),
        F.filter("members", is_similar)["node"].alias("alike"),
    )
    return probe_results.where(col("is_crowded") | (size("alike") > 0))


def _bucket_key(length_diff: int, segment: int, shift: int) -> Column:
    """Return the bucket key of a shorter name whose ``segment`` occurs in this name.

    The other name is ``length_diff`` characters shorter, and the segment is offset by ``shift``.
    """
    length = f"(length(name) - {length_diff})"
    start, end = (
        f"({length} * {n} div {MAX_EDITS + 1})" for n in (segment, segment + 1)
    )
    segment_text = f"substr(name, {start} + {1 + shift}, {end} - {start})"
    return expr(f"xxhash64(block, {length}, {segment}, {segment_text})")


def _link_by_deletions(names: DataFrame) -> DataFrame:
    """Link names that share a deletion variant (``rest``), based on their deletion positions.

    Names with at most one deletion are all within two edits of each other, so they link to one
    hub node. A name with two deletions links to that hub if one of those names has no deletions
    or shares a deletion position with it. It also links to names with the same two positions.
    """
    variants = names.select("node", "block", col("name").alias("rest"))
    variants = _expand_deletions(variants, "first_gap", lit(1))
    variants = _expand_deletions(variants, "second_gap", col("first_gap"))

    has_two_deletions = isnotnull("second_gap")
    variant_window = Window.partitionBy("block", "rest")
    no_deletion = lit(0)
    hub_positions = collect_set(
        when(~has_two_deletions, coalesce("first_gap", no_deletion))
    ).over(variant_window)
    links_to_hub = arrays_overlap(
        hub_positions, array(no_deletion, "first_gap", "second_gap")
    )
    hub_node = when(
        links_to_hub, F.min(when(~has_two_deletions, col("node"))).over(variant_window)
    )
    same_positions_node = F.min("node").over(
        Window.partitionBy("block", "rest", "first_gap", "second_gap")
    )
    return (
        variants.withColumn("hub", hub_node)
        .withColumn("twin", same_positions_node)
        .select(col("node").alias("a"), explode(array("hub", "twin")).alias("b"))
        .where(col("a") != col("b"))
        .distinct()
    )


def _expand_deletions(
    variants: DataFrame, position_column: str, start: Column
) -> DataFrame:
    """Expand each variant into itself and every single-character deletion from ``start`` onward."""
    variant = col("rest")
    position = col(position_column)
    positions = when(start <= F.length(variant), sequence(start, F.length(variant)))
    positions_with_null = array_append(
        coalesce(positions, array().cast("array<int>")), None
    )
    shortened = overlay(variant, lit(""), position, lit(1))
    return variants.withColumn(
        position_column, explode(positions_with_null)
    ).withColumn("rest", coalesce(shortened, variant))
