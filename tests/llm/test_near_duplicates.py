"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from chartspark.llm import crowd_tiles, near_duplicates
from chartspark.llm.alignment import is_within_edit_distance
from chartspark.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from chartspark.llm.order_minhash import OrderMinHash
from chartspark.llm.words import split_casefolded_words
from chartspark.operators.skew import HOT_KEY_ROWS_CONF
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    reference_edit_distance,
    generate_words,
    reference_connected_components,
)
from tests.support.tables import LARGE_SCALE_CONF, settings


def brute_force_duplicate_classes(texts: list[str]) -> dict[int, int]:
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    word_counts = list(map(Counter, words))

    def is_similar(a: int, b: int) -> bool:
        max_length = max(len(words[a]), len(words[b]))
        is_candidate = 5 * min(len(words[a]), len(words[b])) >= 4 * max_length
        is_candidate = (
            is_candidate
            and 5 * (word_counts[a] & word_counts[b]).total() >= 4 * max_length
        )
        return (
            is_candidate
            and 5 * reference_edit_distance(words[a], words[b]) <= max_length
        )

    ids = range(len(texts))
    return reference_connected_components(
        ids, (pair for pair in combinations(ids, 2) if is_similar(*pair))
    )


def generate_edge_case_corpus() -> list[str]:
    """Generate variants above and below the threshold, an edit chain, boilerplate and reorderings."""
    rng, texts = Random(3), []
    for _ in range(6):
        original = generate_words(rng, 90)
        texts += [
            original,
            original,
            *(apply_random_edits(rng, original, n) for n in (1, 3, 5, 8, 12, 30)),
        ]
        texts += [original[:76], original[:60], original[45:] + original[:45]]
    texts.append(generate_words(rng, 80))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 6))
    boilerplate = generate_words(rng, 60)
    texts += [boilerplate + generate_words(rng, n) for n in range(4, 44)]
    texts += [["la"] * n for n in (3, 30, 33, 50, 200)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("tiled_blocks", [0, 99], ids=["prefixes", "tiles"])
def test_clusters_match_brute_force(spark, monkeypatch, tiled_blocks):
    monkeypatch.setattr(near_duplicates, "_TILED_BLOCKS", tiled_blocks)
    monkeypatch.setattr(crowd_tiles, "_BLOCK_TEXTS", 7)
    texts = generate_edge_case_corpus()
    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_by_id(
            cluster_near_duplicates(documents(spark, enumerate(texts)))
        )
    assert {
        n: row["class_id"] for n, row in actual.items()
    } == brute_force_duplicate_classes(texts)
    assert all(row["kept"] == (row["class_id"] == n) for n, row in actual.items())


def test_recall_for_copies_with_2_to_18_percent_of_words_edited(spark):
    rng = Random(8)
    texts = []
    edit_percents = [2, 5, 10, 15, 18]
    for percent in edit_percents * 100:
        original = generate_words(rng, rng.randint(50, 250))
        edited = apply_random_edits(rng, original, len(original) * percent // 100)
        texts += [" ".join(original), " ".join(edited)]
    actual = collect_by_id(cluster_near_duplicates(documents(spark, enumerate(texts))))
    expected = brute_force_duplicate_classes(texts)
    assert expected == {doc_id: doc_id - doc_id % 2 for doc_id in actual}
    assert all(
        row["class_id"] in (doc_id, expected[doc_id]) for doc_id, row in actual.items()
    )
    detected = Counter(
        edit_percents[n // 2 % 5] for n, row in actual.items() if not row["kept"]
    )
    assert (
        detected[2] == detected[5] == detected[10] == 100
        and detected[15] >= 98
        and detected[18] >= 90
    )


@pytest.fixture
def aligned(monkeypatch) -> list[int]:
    """Record the number of pairs aligned per step, treating every candidate group as large."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    monkeypatch.setattr(near_duplicates, "_TILED_BLOCKS", 0)
    return pair_counts


def test_large_cluster_and_shared_boilerplate_need_few_alignments(spark, aligned):
    rng = Random(4)
    original = generate_words(rng, 150)
    boilerplate = generate_words(rng, 70)
    texts = [apply_random_edits(rng, original, 2) for _ in range(600)]
    texts += [boilerplate + generate_words(rng, 40) for _ in range(600)]
    actual = collect_by_id(
        cluster_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    )
    assert [actual[n]["class_id"] for n in range(1200)] == [0] * 600 + list(
        range(600, 1200)
    )
    assert sum(aligned) < 4 * len(texts)


def test_clusters_heavily_edited_copies_without_original_or_all_pairs_alignment(
    spark, aligned
):
    rng = Random(7)
    original = generate_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, original, 17)) for _ in range(700)]
    actual = collect_by_id(cluster_near_duplicates(documents(spark, enumerate(texts))))
    words = split_casefolded_words(texts)
    for a, b in combinations(range(700), 2):
        if actual[a]["class_id"] != actual[b]["class_id"]:
            assert not is_within_edit_distance(
                words.of(a), words.of(b), int(max(words.counts[[a, b]])) // 5
            )
    assert len(aligned) > 2 and sum(aligned) < 40 * len(texts)


def test_tile_edges_connect_all_components_with_a_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(crowd_tiles, "_BLOCK_TEXTS", 40)
    texts = generate_edge_case_corpus()
    candidates_df = documents(spark, enumerate(texts))["doc_id", "text"]
    block_counts_df = crowd_tiles.with_block_counts(
        candidates_df.selectExpr("*", "doc_id component", "1 crowd")
    )
    edges = crowd_tiles.find_edges_by_tile(block_counts_df, 0.8).collect()
    assert reference_connected_components(
        range(len(texts)), edges
    ) == brute_force_duplicate_classes(texts)


def test_hot_key_pairs_are_spread_across_partitions(spark):
    texts_df = documents(spark, [(n, f"text {n}") for n in range(801)]).select(
        "doc_id", "text"
    )
    skewed_pairs_df = spark.range(1, 801).selectExpr(
        "id AS a", "0L AS b", "1 AS needed"
    )
    with settings(spark, {**LARGE_SCALE_CONF, HOT_KEY_ROWS_CONF: "50"}):
        joined_df = near_duplicates._with_texts(
            skewed_pairs_df.union(skewed_pairs_df), texts_df
        )
        rows = joined_df.selectExpr(
            "a", "text", "other", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, f"text {n}", "text 0") for n in range(1, 801)
    ]
    assert max(Counter(row.task for row in rows).values()) < 400


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(Random(5), 60_000)
    rows = [
        *enumerate([None, "", "?!", "...", "Two words", "two, WORDS!", "words two"], 1),
        (8, " ".join(long_doc_words)),
        (9, " ".join(apply_random_edits(Random(6), long_doc_words, 900))),
        *[(10, "listed twice")] * 2,
        *[(11, "an earlier text"), (11, "the greatest text")],
        *[(None, "Two words")] * 2,
    ]
    docs_df = documents(spark, rows)
    clusters = cluster_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert clusters[:2] == [(None, None, True)] * 2
    assert [row.class_id for row in clusters[2:]] == [1, 1, 3, 4, 5, 5, 7, 8, 8, 10, 11]

    deduplicated_df = drop_near_duplicates(docs_df).orderBy("doc_id")
    assert deduplicated_df.columns == docs_df.columns
    rows = deduplicated_df.collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 3, 4, 5, 7, 8, 10, 11]
    assert (rows[-1].text, rows[-1].class_id) == ("the greatest text", "mine")


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        cluster_near_duplicates(documents(spark, []), 0)


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def sketch_match_rate(a: list[str], b: list[str]) -> float:
        signature_a, signature_b = OrderMinHash(sampled=3, sketches=600).sign(
            [" ".join(a), " ".join(b)]
        )
        return np.mean(signature_a[2] == signature_b[2])

    blocks = [generate_words(Random(n), 100) for n in range(10)]
    words = sum(blocks, [])
    assert sketch_match_rate(
        words, apply_random_edits(Random(1), words, 10)
    ) == pytest.approx(0.91**3, abs=0.1)
    assert sketch_match_rate(words, sum(reversed(blocks), [])) < 0.05
    assert sketch_match_rate(blocks[0] * 2, blocks[0] * 6) < 0.1
