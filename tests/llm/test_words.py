"""Tests for word hashing and sequence alignment against reference implementations."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartspark.llm import alignment, words
from chartspark.llm.alignment import (
    common_subsequence_length,
    edit_distance,
    find_best_window_match,
    is_within_edit_distance,
)
from chartspark.llm.words import (
    split_casefolded_words,
    rolling_hashes,
    split_verbatim_words,
)
from tests.llm.corpus import reference_edit_distance, reference_lcs_length


def is_same_grouping(first: list, second: list) -> bool:
    return (
        len(set(first)) == len(set(second)) == len(set(zip(first, second, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.text("aAb\0é😀 \t\n\v\x1c\u00a0", max_size=30), max_size=5))
def test_verbatim_words_split_on_ascii_whitespace(texts):
    tokens = split_verbatim_words(texts)
    expected = [list(re.finditer(r"[^ \t-\r]+", text)) for text in texts]
    assert tokens.counts.tolist() == [len(matches) for matches in expected]
    for row, matches in enumerate(expected):
        spans = [tokens.span(row, i, i + 1) for i in range(len(matches))]
        assert spans == [match.span() for match in matches]
    assert is_same_grouping(
        tokens.hashes.tolist(), [m[0] for matches in expected for m in matches]
    )


def test_casefolded_words_ignore_case_and_punctuation_and_split_ideographs():
    tokens = split_casefolded_words(["Été, 2 fois!", "", "éTÉ|2...FOIS", "日本go語"])
    assert tokens.of(0).tolist() == tokens.of(2).tolist()
    assert tokens.counts.tolist() == [3, 0, 3, 4]


def test_word_hashes_are_independent_of_chunk_size(monkeypatch):
    texts = ["one two  three\nfour " * 40, "", "x" * 700, "two"]
    unchunked = split_verbatim_words(texts)
    monkeypatch.setattr(words, "_STRETCH", 16)
    assert split_verbatim_words(texts).hashes.tolist() == unchunked.hashes.tolist()


def test_word_hashes_do_not_collide_on_thue_morse_strings():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    assert (
        len(set(split_verbatim_words([word, word.translate({97: 98, 98: 97})]).hashes))
        == 2
    )


@pytest.mark.parametrize("length", [1, 2, 5, 15, 35, 400, 401])
def test_rolling_hashes_match_iff_ngrams_are_equal(length):
    tokens = Random(1).choices("ab", (9, 1), k=400)
    ngrams = [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
    hashes = rolling_hashes(split_verbatim_words([" ".join(tokens)]).hashes, length)
    assert is_same_grouping(hashes.tolist(), ngrams)


@pytest.mark.parametrize("strip", [3, 1024])
def test_banded_alignments_are_exact_within_bounds(monkeypatch, strip):
    monkeypatch.setattr(alignment, "_STRIP", strip)
    monkeypatch.setattr(alignment, "_NARROW_BAND", 2)
    rng = Random(2)
    for _ in range(150):
        a, b = (
            rng.choices(range(rng.randint(1, 6)), k=rng.randint(0, 40)) for _ in "ab"
        )
        lcs_length = reference_lcs_length(a, b)
        arrays = (np.array(a, int), np.array(b, int))
        for bound in {0, lcs_length // 2, lcs_length, lcs_length + 1, 45}:
            actual = common_subsequence_length(*arrays, bound)
            assert actual == lcs_length if bound <= lcs_length else actual <= lcs_length
        distance = reference_edit_distance(a, b)
        for band in {0, distance // 2, max(0, distance - 1), distance, 45}:
            actual = edit_distance(*arrays, band)
            assert actual == distance if band >= distance else actual >= distance
            assert is_within_edit_distance(*arrays, band) == (band >= distance)


def test_best_window_match_excludes_isolated_matches():
    text = np.array([1, 9, 9, 9, 1, 2, 9, 3, 4, 9, 4])
    assert find_best_window_match(np.array([1, 2, 3, 4]), text, 6) == (4, 4, 9)
    assert find_best_window_match(np.array([7]), text, 6) == (0, 0, 0)
