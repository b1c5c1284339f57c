"""Tiled pairwise verification of small groups of near-duplicate candidates.

Each candidate group (the ``crowd`` column) is split into blocks, and a tile is a pair of blocks.
Tiling replicates each text once per block in its group, whereas a prefix filter indexes it under
a fifth of its words. For groups of a few blocks, tiling shuffles fewer rows and takes one pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from chartspark.llm.alignment import is_within_edit_distance
from chartspark.llm.batches import decode, prepare_workers
from chartspark.llm.order_minhash import word_parities
from chartspark.llm.words import split_casefolded_words
from chartspark.operators.skew import join_aggregate

_BLOCK_TEXTS = 2048
_BLOCK_BYTES = 4 << 20


def with_block_counts(texts: DataFrame) -> DataFrame:
    """Add a ``blocks`` column with the number of blocks needed for each text's candidate group."""
    num_blocks = greatest(
        count("*") / _BLOCK_TEXTS, F.sum(octet_length("text")) / _BLOCK_BYTES
    )
    block_counts = texts.groupBy("crowd").agg(ceil(num_blocks).alias("blocks"))
    return join_aggregate(texts, block_counts, ["crowd"], "inner")


def find_edges_by_tile(texts: DataFrame, similarity: float) -> DataFrame:
    """Return enough edges (a, b) to connect all components in a group that share a similar pair."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        pairs = np.array(_find_connecting_pairs(tile, similarity), int).reshape(-1, 2)
        return pa.table(
            [tile["doc_id"].take(indices) for indices in pairs.T], ["a", "b"]
        )

    prepare_workers(texts.sparkSession)
    num_blocks = col("blocks")
    tile_keys = ["crowd", "low", "high"]
    # Repartition explicitly, or Spark would reuse the partitioning by ``crowd`` and run all of a
    # group's tiles in one task.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.withColumn("block", pmod(xxhash64("doc_id"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _find_connecting_pairs(tile: pa.Table, similarity: float) -> list[tuple[int, int]]:
    """Return the row index pairs of similar texts that connect different components.

    Length and parity bitmap filters prune most pairs. The rest are verified by edit distance
    unless they are already connected.
    """
    texts = decode(tile["text"])
    words = split_casefolded_words(texts)
    parities = np.array(word_parities(texts)).view(np.uint64)
    lengths = words.counts
    blocks = tile["block"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    edit_limits = (lengths * (1 - similarity) + 1e-9).astype(int)
    pairs = []
    is_diagonal_tile = tile["low"][0] == tile["high"][0]
    for a in range(len(texts)):
        max_edits = np.maximum(edit_limits[:a], edit_limits[a])
        length_diffs = np.abs(lengths[:a] - lengths[a])
        is_eligible = (labels[:a] != labels[a]) & (
            is_diagonal_tile | (blocks[:a] != blocks[a])
        )
        candidates = np.flatnonzero(is_eligible & (length_diffs <= max_edits))
        hamming = np.bitwise_count(parities[candidates] ^ parities[a]).sum(
            axis=1, dtype=int
        )
        candidates = candidates[
            hamming + length_diffs[candidates] <= 2 * max_edits[candidates]
        ]
        while len(candidates):
            b, candidates = candidates[0], candidates[1:]
            if is_within_edit_distance(words.of(a), words.of(b), int(max_edits[b])):
                labels[labels == labels[a]] = labels[b]
                candidates = candidates[labels[candidates] != labels[a]]
                pairs.append((a, b))
    return pairs
