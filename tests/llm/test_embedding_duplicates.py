"""Tests that embedding links match brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from chartspark.llm import embedding_duplicates
from chartspark.llm.embedding_duplicates import QuantisedVectors, link_embeddings
from chartspark.llm.queries import group_similar_embeddings
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_matches_statement,
    collect_by_id,
    reference_connected_components,
)
from tests.support.tables import LARGE_SCALE_CONF, settings

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def generate_clustered_embeddings(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled clusters with cosine similarities on both sides of the threshold.

    A third of the rows are duplicates of a single vector.
    """
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(8, 24))
    vectors = centroids[rng.integers(8, size=count)] + 0.3 * rng.normal(
        size=(count, 24)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float), rng.choice(
        3, count, p=[0.8, 0.15, 0.05]
    )


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_cosine_upper_bound_always_holds_and_is_usually_tight(width):
    rng = np.random.default_rng(width)
    heavy_tailed = rng.standard_cauchy((60, width)) * 10.0 ** rng.integers(
        -200, 200, (60, 1)
    )
    block = QuantisedVectors.of(
        np.vstack([heavy_tailed, rng.normal(size=(60, width)), np.ones((1, width))])
    )
    margins = block.cosine_ceilings(block) - block.cosines(block)
    assert block.codes.dtype == np.int8
    assert margins.min() >= 0
    assert margins[60:, 60:].max() < 0.04


@pytest.mark.parametrize(("block_rows", "within"), [(40, "label"), (2048, None)])
def test_links_and_components_match_brute_force(spark, block_rows, within):
    vectors, labels = generate_clustered_embeddings(600)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(600, dtype=bool)
    if within:
        adjacency &= labels[:, None] == labels
    embeddings_df = spark.createDataFrame(
        zip(range(600), vectors.tolist(), labels.tolist()), SCHEMA
    )
    with settings(spark, LARGE_SCALE_CONF):
        results = collect_by_id(
            link_embeddings(embeddings_df, 0.93, within, block_rows), "vec_id"
        )
    components = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in range(600)
    ]
    assert [tuple(results[n].values()) for n in range(600)] == expected


def test_empty_block_does_not_double_count_links(spark):
    embeddings_df = spark.createDataFrame(
        [(n, [1.0, n / 1000], 1) for n in range(12)], SCHEMA
    )
    actual = link_embeddings(embeddings_df, block_rows=1).orderBy("vec_id").collect()
    assert actual == [(n, 11, 0, n == 0) for n in range(12)]


def test_fetches_full_precision_vectors_only_for_candidates(spark, monkeypatch):
    fetched_ids = []
    original_recompute = embedding_duplicates._recompute

    def spy_recompute(candidates_df, threshold):
        fetched_ids.extend(candidates_df.toArrow()["node"].to_pylist())
        return original_recompute(candidates_df, threshold)

    monkeypatch.setattr(embedding_duplicates, "_recompute", spy_recompute)
    vectors = np.random.default_rng(2).normal(size=(300, 48))
    vectors[200] = vectors[7] + 0.01
    embeddings_df = spark.createDataFrame(
        [(n, v, 1) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    assert link_embeddings(embeddings_df, block_rows=50).where(
        "NOT kept"
    ).collect() == [(200, 1, 7, False)]
    assert sorted(fetched_ids) == [7, 200]


def test_handles_edge_case_rows(spark):
    rows = [(n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS * 2, 10)]
    rows += [
        (1, [1e-300, 0.0], 1),
        (2, [1e300, 1.0], 1),
        (2, [1e300, 1.0], 1),
        (3, [1.0], 1),
    ]
    rows += [(4, [1.0, 0.0], None), (5, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
    singletons = [(n, 0, n, True) for n in (3, 4, 5, *range(10, 22))]
    actual = link_embeddings(embeddings_df).orderBy("vec_id").collect()
    assert actual == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]
    assert link_embeddings(embeddings_df.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark, tmp_path):
    vectors, labels = generate_clustered_embeddings(150)
    columns = {
        "vec_id": range(156),
        "embedding": pa.array(
            vectors.tolist() + INVALID_EMBEDDINGS, pa.list_(pa.float32())
        ),
        "label": [None, *labels[1:].tolist(), *[0] * 6],
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert_matches_statement(group_similar_embeddings, spark, tmp_path, "embeddings")
