"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full sequences are final. The rest move to the next level as single items and
are repacked with those from other groups, until they all fit in one group.
"""

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from chartspark.llm.batches import map_texts, prepare_workers
from chartspark.llm.tables import store, unique_column_name
from chartspark.llm.tokens import ID_TYPE, make_token_encoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "item long, bin long, offset long, fill long"


def split_into_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids only if they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, as little-endian
    unsigned 32-bit integers. A null or empty text yields only the end id. Rows with null or
    duplicate ids are split like any other, other columns are ignored, and empty input stays empty.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encode = make_token_encoder(documents.sparkSession, tokenizer)
    end_token = np.array([end_id], ID_TYPE)

    def split_batch(rows: pa.RecordBatch, texts: list[str]) -> dict:
        token_ids = [np.concatenate([ids, end_token]) for ids in encode(texts)]
        splits = [
            (row, start)
            for row, ids in enumerate(token_ids)
            for start in range(0, len(ids), capacity)
        ]
        pieces = [token_ids[row][start : start + capacity] for row, start in splits]
        row_indices, starts = np.array(splits).T
        return {
            "doc_id": rows["doc_id"].take(row_indices),
            "piece": starts // capacity,
            "start": starts,
            "length": list(map(len, pieces)),
            "ids": [piece.tobytes() for piece in pieces],
        }

    return map_texts(
        documents.select(col("doc_id").cast("long"), "text"), split_batch, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    min_fill_ratio: float = 0.995,
    group_size: int = 50_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, preserving its other columns.

    Packing depends only on ``length``, which must be between 1 and ``capacity``. A sequence is
    final once it reaches ``min_fill_ratio`` of its capacity. Each task packs about ``group_size``
    items, with ties in length broken by stored order. Duplicate rows are placed separately, and
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    join_key = unique_column_name(pieces, "item")
    pieces = store(pieces.withColumn(join_key, monotonically_increasing_id()), "pieces")
    items = pieces.select(join_key, "length").toDF("item", "size")
    levels, num_items = [], items.count()
    for level in count():
        num_groups = max(1, math.ceil(num_items / group_size))
        levels.append(
            store(_pack_groups(items, num_groups, level, capacity), "placements")
        )
        is_underfull = (col("offset") == 0) & (col("fill") < min_fill_ratio * capacity)
        items = (
            levels[-1].where(is_underfull).select("bin", "fill").toDF("item", "size")
        )
        prev_num_items = num_items
        num_items = items.count()
        # Stop once the remaining items were packed in a single group or are too large to combine.
        if num_groups == 1 or num_items < 2 or num_items > 0.999 * prev_num_items:
            break
    placements = _resolve_placements(levels).toDF(join_key, "sequence_id", "offset")
    return pieces.join(placements, join_key).drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length`` and ordered ``pieces``."""
    metadata_cols = "offset", "length", "doc_id", "piece"
    parts = sort_array(collect_list(struct(*metadata_cols, "ids"))).alias("parts")
    grouped = packed.groupBy("sequence_id").agg(parts, F.sum("length").alias("length"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in input order, into the fullest bin that has room for it.

    Returns each item's bin, identified by the index of its first item, and its offset in that bin.
    """
    bins, offsets = [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r units free.
    for item, size in enumerate(sizes):
        if not size or not 0 < size <= capacity:
            raise ValueError(
                f"a piece of length {size} does not fit a sequence of {capacity}"
            )
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_groups(
    items: DataFrame, num_groups: int, level: int, capacity: int
) -> DataFrame:
    """Return each item's ``bin`` (the id of its first item), ``offset`` and the bin's ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].to_pylist()
        item_ids = group["item"]
        bins, offsets = pack_best_fit(sizes, capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)[bins]
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids.take(bins),
                "offset": offsets,
                "fill": fills,
            }
        )

    bucketed = items.withColumn(
        "group", pmod(xxhash64("item", lit(level)), lit(num_groups))
    )
    return (
        bucketed.repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve nested bins into each piece's top-level bin and absolute offset."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        joined = level.join(placements.toDF("bin", "outer", "shift"), "bin", "left")
        offset = col("offset") + coalesce("shift", lit(0))
        placements = joined.select("item", coalesce("outer", "bin"), offset)
    return placements
