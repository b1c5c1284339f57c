"""Tests for spelling variants against an all-pairs comparison. The misspellings are synthetic."""

from itertools import combinations, product
from os.path import commonprefix
from random import Random

import pytest

from chartspark.llm import spelling
from chartspark.llm.queries import group_spelling_variants
from chartspark.llm.spelling import (
    count_words,
    group_variants,
    near_words,
    explode_words,
)
from tests.llm.corpus import assert_matches_statement, documents
from tests.support.compare import get_executed_plan
from tests.support.tables import LARGE_SCALE_CONF, settings


def vocabulary(spark, word_counts: dict[str | None, int]):
    return spark.createDataFrame(
        list(word_counts.items()), "word string, n long"
    ).coalesce(2)


def brute_force_similar_pairs(words: set[str]) -> list[tuple[str, str]]:
    def is_one_edit_apart(word: str, other: str) -> bool:
        prefix_length = len(commonprefix([word, other]))
        return other[prefix_length + 1 :] in (
            word[prefix_length:],
            word[prefix_length + 1 :],
        )

    sorted_words = sorted(words, key=lambda word: (len(word), word))
    return sorted(
        pair for pair in combinations(sorted_words, 2) if is_one_edit_apart(*pair)
    )


def collect_similar_pairs(
    spark, words: set[str], max_bucket_size: int
) -> list[tuple[str, str]]:
    pairs_df = near_words(vocabulary(spark, dict.fromkeys(words, 1)), max_bucket_size)
    return sorted(map(tuple, pairs_df.select("word", "other").collect()))


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_near_words_matches_brute_force(spark, crowd):
    rng = Random(1)
    words = {
        "".join(letters) for size in range(8) for letters in product("aé", repeat=size)
    }
    words |= {"".join(rng.choices("aaaab🙂", k=rng.randint(8, 11))) for _ in range(900)}
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_similar_pairs(spark, words, crowd) == brute_force_similar_pairs(
            words
        )


def test_chunk_shared_by_all_words_yields_few_candidates(spark, monkeypatch):
    rng = Random(2)
    candidate_counts = []
    original_verified = spelling._verified

    def verified_spy(signatures_df):
        chunks_df = signatures_df.where("is_chunked")
        grams_df = signatures_df.where("NOT is_chunked")
        candidate_counts.append(chunks_df.join(grams_df, "bucket").count())
        return original_verified(signatures_df)

    monkeypatch.setattr(spelling, "_verified", verified_spy)
    words = {
        "".join(rng.choices("abcdefghij", k=4)) + "ologically" for _ in range(1500)
    }
    assert collect_similar_pairs(spark, words, 16) == brute_force_similar_pairs(words)
    assert sum(candidate_counts) < 60 * len(words)


def test_grouping_requires_frequency_ratio_breaks_ties_by_code_point_and_resolves_roots(
    spark,
):
    chain = {"b" * step + "a" * (8 - step): 5**step for step in range(7)}
    word_counts = chain | {
        "colour": 5,
        "coloür": 25,
        "colouz": 25,
        "flavor": 5,
        "flavour": 24,
        None: 9,
    }
    actual = {
        row.word: row[1:]
        for row in group_variants(vocabulary(spark, word_counts)).collect()
    }
    assert {actual[word][1] for word in chain} == {"bbbbbbaa"}
    assert actual["aaaaaaaa"] == ("baaaaaaa", "bbbbbbaa", 1, 1, 5)
    assert actual["colour"] == ("colouz", "colouz", 5, 2, 25)
    assert actual["flavor"] == (None, "flavor", 5, 1, None)
    assert len(actual) == len(word_counts) - 1
    with pytest.raises(ValueError, match="ratio"):
        group_variants(vocabulary(spark, word_counts), 1)


def test_word_tables_are_not_broadcast_even_when_small(spark, monkeypatch):
    plans, original_store = [], spelling.store

    def store_spy(df, label):
        df.collect()
        plans.append(get_executed_plan(df))
        return original_store(df, label)

    monkeypatch.setattr(spelling, "store", store_spy)
    variants_df = group_variants(vocabulary(spark, {"colour": 25, "colouz": 5}))
    assert [row.root for row in variants_df.collect()] == ["colour", "colour"]
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, get_executed_plan(variants_df)]
    )


def test_handles_edge_case_rows(spark):
    long_word = "".join(Random(3).choices("abc", k=200_000))
    variants = [
        long_word[:-9] + long_word[-8:],
        "x" + long_word[1:],
        long_word + "x",
        long_word[:-2] + "xx",
    ]
    rows = [(1, None), (2, ""), (3, f"{long_word} " * 25), (4, " ".join(variants * 5))]
    rows += [
        *[(5, "ÉCOLES, écoles9Short×")] * 3,
        *[(None, "Écoles\tshort×語rarely short")] * 2,
    ]
    words_df = explode_words(documents(spark, rows))
    assert "Python" not in get_executed_plan(words_df)
    actual = {
        row.word: (row.root, row.n)
        for row in group_variants(count_words(words_df)).collect()
    }
    expected = dict.fromkeys(variants[:3], (long_word, 5)) | {
        long_word: (long_word, 25)
    }
    assert actual == expected | {
        word: (word, 5) for word in ("Écoles", "short×", variants[3])
    }


def test_empty_input_returns_no_variants(spark):
    assert group_variants(count_words(explode_words(documents(spark, [])))).isEmpty()


def test_job_matches_reference_sql(spark, samples):
    assert_matches_statement(
        group_spelling_variants, spark, samples / "sf0.01", "documents"
    )
