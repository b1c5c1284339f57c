"""Tests for repeated-passage removal against a brute-force count of every word window."""

import re
from collections import Counter
from random import Random

import pytest

from chartspark.llm.queries import remove_repeated_passages
from chartspark.llm.repeats import Anchors, remove_repeats
from tests.llm.corpus import (
    assert_matches_statement,
    collect_by_id,
    documents,
    generate_words,
)
from tests.support.tables import LARGE_SCALE_CONF, settings


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def assert_matches_brute_force(spark, texts: list[str | None], window: int) -> None:
    words = list(map(split, texts))
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    actual = collect_by_id(remove_repeats(documents(spark, enumerate(texts)), window))
    for doc_id, row in actual.items():
        starts = [i for i, ngram in enumerate(ngrams[doc_id]) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        assert split(row["text"]) == [
            w for i, w in enumerate(words[doc_id]) if i not in removed_indices
        ]
        assert (row["n_words"], row["n_removed"]) == (
            len(words[doc_id]),
            len(removed_indices),
        )
        removed_words = split(
            " ".join(texts[doc_id][slice(*span.values())] for span in row["removed"])
        )
        assert removed_words == [words[doc_id][i] for i in sorted(removed_indices)]
    assert len(actual) == len(texts)
    assert 0 < sum(row["n_removed"] for row in actual.values()) < sum(map(len, words))


@pytest.mark.parametrize("window", [1, 4, 13, 35, 50])
def test_any_two_windows_share_an_anchor(window):
    anchors = Anchors.for_window(window)
    shifts = range(window - anchors.length + 1)
    anchor_shifts = [
        {s for s in shifts if (start + s) % anchors.period in anchors.cover}
        for start in range(40)
    ]
    assert all(first & second for first in anchor_shifts for second in anchor_shifts)
    assert len(anchors.cover) <= anchors.period**0.5 + 1


def test_removes_full_window_repeats_at_all_offsets_but_not_shorter_ones(spark):
    rng, texts = Random(1), []
    for first_offset in range(21):
        for second_offset in range(first_offset + 1):
            for length in (34, 35):
                passage = generate_words(rng, length)
                for offset in (first_offset, second_offset):
                    padding = [f"only{len(texts)}"]
                    texts.append(
                        " ".join(
                            padding * offset + passage + padding * rng.randint(0, 3)
                        )
                    )
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [2, 12, 35])
def test_handles_overlapping_repeats_and_edge_case_texts(spark, window):
    rng = Random(window)

    def generate_repetitive_text(length: int) -> str:
        words = rng.choices(
            ["a", "A", "é\u00a0x", f"{length}"], (30, 2, 1, 1), k=length
        )
        return "".join(word + rng.choice([" ", "\n", " \t", "\v\r"]) for word in words)

    long_doc_words = generate_words(rng, 100_000)
    texts = [generate_repetitive_text(length) for length in range(0, 160, 4)]
    texts += [
        None,
        " ",
        " ".join(long_doc_words + long_doc_words[500:540]),
        "b " * (window + 1),
        "c " * window,
    ]
    assert_matches_brute_force(spark, texts, window)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(1, "one two three")] * 2 + [
        (None, "one two three"),
        (2, "a b c"),
        (2, "x  y z x y z"),
    ]
    cleaned_df = remove_repeats(documents(spark, rows), 3).orderBy("doc_id")
    actual = cleaned_df.select("doc_id", "text", "n_removed").collect()
    assert actual == [(None, "one two three", 0), (1, "one two three", 0), (2, "", 6)]
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, samples):
    assert_matches_statement(
        remove_repeated_passages, spark, samples / "sf0.01", "documents"
    )
