"""Exact near-duplicate detection for embeddings, with an int8 dot-product prefilter.

Identical vectors are deduplicated, and the rest are quantised to int8 codes as they are read. Each
label's vectors are hash-partitioned into blocks of bounded size. Each pair of blocks forms a tile
handled by one task, so even a very large label is distributed across the cluster. Tiles are
processed in two passes:

1. Candidate generation uses only the codes. Each vector's quantisation error bounds the difference
   between the true and approximate cosine similarity, which prunes nearly all pairs.
2. Verification uses the full vectors of only those rows that may still have a match in the tile.
   Only pairs that could reach the threshold are recomputed in double precision.

The data replicated to every tile is therefore one byte per dimension. Both passes emit per-vector
rows, never pairs.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chartspark.llm.batches import prepare_workers
from chartspark.llm.tables import deduplicate_by_id, smallest_connected, store
from chartspark.operators.skew import join_aggregate, salted_join

_QUANTISATION_LEVELS = 127
# Well above the float64 rounding error incurred when computing the upper bound itself.
_ROUNDING_TOLERANCE = 1e-9
_STRIP_ROWS = 256
_CODES_SCHEMA = "struct<codes: binary, step: double, error: double>"
# "space" identifies a (label, dimension) group; "low" and "high" are two block IDs within it.
_TILE_KEYS = ("space", "low", "high")
_CANDIDATE_COLUMNS = (*_TILE_KEYS, "block", "node", "copies")


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    block_rows: int = 2048,
) -> DataFrame:
    """Link all pairs of rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Only rows with the same non-null value in the ``within`` column are compared; pass None to
    compare all rows. Returns ``vec_id``, ``n_links`` (number of direct neighbours),
    ``component_id`` (smallest ID in the connected component) and ``kept``. The cost is quadratic
    in the number of distinct vectors per label.

    Null, empty and all-zero vectors are never linked, nor are vectors with null or non-finite
    elements. Vectors of different dimensions are not compared. Rows are deduplicated by ID, keeping
    the greatest vector. Rows with a null ID are never linked, get a null component and are kept.
    Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    prepare_workers(embeddings.sparkSession)
    df = embeddings.select(
        col("vec_id").cast("long"),
        (col(within) if within else lit(0)).alias("label"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    df = deduplicate_by_id(df, "vec_id", "vector", "label")
    valid_df = df.dropna().where(_is_finite_nonzero(col("vector")))
    duplicates_df = store(_find_exact_duplicates(valid_df), "copies")
    distinct_df = _with_node_id(valid_df, duplicates_df).where(
        col("vec_id") == col("node")
    )
    candidates_df = store(
        _find_candidates(_build_tiles(distinct_df, block_rows), threshold), "suspects"
    )
    vectors_df = df.select(col("vec_id").alias("node"), "vector")
    links_df = store(
        _recompute(candidates_df.join(vectors_df, "node"), threshold), "links"
    )

    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = smallest_connected(
        links_df.select("node", "root").toDF("a", "b").distinct()
    )
    members_df = _with_node_id(df.select("vec_id"), duplicates_df)
    nodes_df = degrees_df.join(components_df, "node")
    joined_df = salted_join(members_df, nodes_df, ["node"], "left", spread_by="vec_id")

    n_links = coalesce("links", lit(0)) + col("copies") - 1
    component_id = coalesce("component", "node")
    is_kept = component_id.eqNullSafe(col("vec_id"))
    return joined_df.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


@dataclass(frozen=True)
class Codes:
    """Int8-quantised unit vectors, approximated by ``steps * codes`` with L2 error ``errors``."""

    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    def __len__(self) -> int:
        return len(self.steps)

    def __getitem__(self, rows: slice | np.ndarray) -> Self:
        return type(self)(*(field[rows] for field in vars(self).values()))

    def cosine_ceilings(self, other: "Codes") -> np.ndarray:
        """Return upper bounds on the pairwise cosine similarities.

        Quantisation errors e and f change a dot product by at most e + f + ef.
        """
        # Floats represent these integer sums exactly and allow fast BLAS matrix multiplication.
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTISATION_LEVELS**2 < 2**24
            else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        error_bounds = np.outer(1 + self.errors, 1 + other.errors) - (
            1 - _ROUNDING_TOLERANCE
        )
        return dot_products * np.outer(self.steps, other.steps) + error_bounds

    def could_reach(self, other: "Codes", threshold: float) -> np.ndarray:
        is_candidate = np.empty((len(self), len(other)), bool)
        for start in range(0, len(self), _STRIP_ROWS):
            chunk = slice(start, start + _STRIP_ROWS)
            is_candidate[chunk] = self[chunk].cosine_ceilings(other) >= threshold
        return is_candidate


@dataclass(frozen=True)
class QuantisedVectors(Codes):
    """Quantised codes together with their full-precision ``vectors``."""

    vectors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        steps = np.abs(normalised).max(axis=1, keepdims=True) / _QUANTISATION_LEVELS
        codes = np.rint(normalised / steps).astype(np.int8)
        return cls(
            codes,
            steps[:, 0],
            np.linalg.norm(normalised - codes * steps, axis=1),
            vectors,
        )

    def cosines(self, other: Self) -> np.ndarray:
        squared_norms = [
            np.einsum("ij,ij->i", v, v) for v in (self.vectors, other.vectors)
        ]
        return self.vectors @ other.vectors.T / np.sqrt(np.outer(*squared_norms))

    def links(self, other: Self, threshold: float) -> np.ndarray:
        adjacency = self.could_reach(other, threshold)
        for row in np.flatnonzero(adjacency.any(axis=1)):
            candidates = np.flatnonzero(adjacency[row])
            adjacency[row, candidates] = (
                self[row : row + 1].cosines(other[candidates])[0] >= threshold
            )
        return adjacency


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _find_exact_duplicates(valid_df: DataFrame) -> DataFrame:
    """Find duplicates by a 128-bit hash of label and vector; ``node`` is each group's lowest ID."""
    hash_cols = {
        f"hash{seed}": xxhash64(lit(seed), "label", "vector") for seed in range(2)
    }
    hashed_df = valid_df.withColumns(hash_cols).select("vec_id", *hash_cols)
    agg_exprs = F.min("vec_id").alias("node"), count("*").alias("copies")
    groups_df = hashed_df.groupBy(*hash_cols).agg(*agg_exprs).where(col("copies") > 1)
    return join_aggregate(hashed_df, groups_df, list(hash_cols), "inner").drop(
        *hash_cols
    )


def _with_node_id(rows: DataFrame, copies: DataFrame) -> DataFrame:
    defaults = {
        "node": coalesce("node", "vec_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return rows.join(copies, "vec_id", "left").withColumns(defaults)


def _build_tiles(distinct_df: DataFrame, block_rows: int) -> DataFrame:
    """Quantise each vector and replicate its codes to every tile that includes its block."""
    quantised = arrow_udf(_quantise, _CODES_SCHEMA)("vector").alias("rounded")
    codes_df = distinct_df.select(
        "node", "copies", "label", F.size("vector").alias("width"), quantised
    )
    codes_df = store(codes_df.select("*", "rounded.*").drop("rounded"), "codes")
    num_blocks = ceil(count("*") / block_rows).alias("blocks")
    groups_df = codes_df.groupBy("width", "label").agg(
        F.min("node").alias("space"), num_blocks
    )
    return (
        join_aggregate(codes_df, groups_df, ["width", "label"], "inner")
        .withColumn("block", pmod(xxhash64("node"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_CANDIDATE_COLUMNS, "codes", "step", "error")
    )


def _quantise(vectors: pa.Array) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    chunks = []
    for dim in np.unique(dims):
        quantised = QuantisedVectors.of(_to_matrix(vectors.filter(dims == dim)))
        fields = (
            [codes.tobytes() for codes in quantised.codes],
            quantised.steps,
            quantised.errors,
        )
        chunks.append(pa.StructArray.from_arrays(fields, ["codes", "step", "error"]))
    return pa.concat_arrays(chunks).take(dims.argsort(kind="stable").argsort())


def _find_candidates(tiles_df: DataFrame, threshold: float) -> DataFrame:
    """Return the rows of each tile that may have a match in it, based on their codes alone."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(tile["codes"].to_numpy()), np.int8).reshape(
            len(tile), -1
        )
        quantised = Codes(codes, tile["step"].to_numpy(), tile["error"].to_numpy())
        left, right = _sides(tile)
        mask = quantised[left].could_reach(quantised[right], threshold) & (
            left[:, None] != right
        )
        candidates = np.union1d(left[mask.any(axis=1)], right[mask.any(axis=0)])
        return tile.select(_CANDIDATE_COLUMNS).take(candidates)

    schema = ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
    return tiles_df.groupBy(*_TILE_KEYS).applyInArrow(prefilter_tile, schema)


def _recompute(suspects: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates in double precision.

    Returns each linked ``node`` with its ``links`` count and component ``root`` within each tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        vectors = QuantisedVectors.of(_to_matrix(tile["vector"].combine_chunks()))
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = _sides(tile)
        adjacency = vectors[left].links(vectors[right], threshold)
        if np.array_equal(left, right):
            adjacency = np.triu(adjacency, 1)
        left_degrees = np.einsum("ij,j->i", adjacency, copies[right])
        degrees = np.concatenate(
            [left_degrees, np.einsum("ij,i->j", adjacency, copies[left])]
        )
        node_ids = nodes[np.concatenate([left, right])]
        roots = nodes[left][_find_component_roots(adjacency)]
        return pa.table({"node": node_ids, "links": degrees, "root": roots}).filter(
            degrees > 0
        )

    return suspects.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node long, links long, root long"
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sides(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for diagonal tiles."""
    block_ids = tile["block"].to_numpy()
    return [
        np.flatnonzero(block_ids == tile[key][0].as_py()) for key in ("low", "high")
    ]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with its component's lowest row index (-1 if unlinked)."""
    row_roots, col_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            columns = np.flatnonzero(adjacency[frontier].any(axis=0) & (col_roots < 0))
            col_roots[columns] = root
            frontier = np.flatnonzero(
                adjacency[:, columns].any(axis=1) & (row_roots < 0)
            )
    return np.concatenate([row_roots, col_roots])
