"""Tests for token counting and sequence packing against direct tokenizer output."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, posexplode
from tokenizers import Tokenizer

from chartspark.llm import tokens
from chartspark.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from chartspark.llm.queries import count_tokens, pack_sequences
from chartspark.llm.token_counts import (
    length_histogram,
    length_quantiles,
    build_histogram,
    truncated_totals,
)
from tests.llm.corpus import documents, generate_words
from tests.support.compare import collect_records

BY_WORD, BY_BYTE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENIZERS = {path: Tokenizer.from_file(str(path)) for path in (BY_WORD, BY_BYTE)}
ENCODERS = {
    path: tokens.CachingEncoder(path.read_text(encoding="utf-8")) for path in TOKENIZERS
}
FRAGMENTS = [
    *"aZ9 .~'\t\n\v\r\0\x1cΣİé😀語\u0301\u00a0\u2028",
    "'s",
    "<|endoftext|>",
    "x" * 60,
]

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "a " * 2047),
    (5, "a " * 2048),
    (6, " ".join(generate_words(Random(1), 30_000))),
    *[(7, "Listed twice ~ <|endoftext|>")] * 2,
    (None, "no id"),
]


def reference_token_ids(text: str | None, tokenizer_path: Path = BY_WORD) -> list[int]:
    return TOKENIZERS[tokenizer_path].encode(text or "", add_special_tokens=False).ids


def check_sequence_lengths(pieces: list[dict], capacity: int) -> list[int]:
    """Assert that every sequence is contiguous and within capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_cached_encoding_matches_whole_text_ids(texts):
    for path, encoder in ENCODERS.items():
        actual = [ids.tolist() for ids in encoder.encode(texts)]
        assert actual == [reference_token_ids(text, path) for text in texts]


def test_cache_collisions_and_overflow_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 5)
    monkeypatch.setattr(tokens, "_POOL_BYTES", 3000)
    encoder = tokens.CachingEncoder(BY_WORD.read_text("utf-8"))
    for seed in range(20):
        text = " ".join(generate_words(Random(seed), 100))
        assert encoder.encode([text])[0].tolist() == reference_token_ids(text)
        assert len(encoder._pool) < 5000


def test_best_fit_selects_fullest_bin_that_fits():
    assert pack_best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit([11], 10)


def test_packed_sequences_preserve_every_document(spark):
    packed_df = pack_pieces(split_into_pieces(documents(spark, EDGE_CASE_ROWS)))
    check_sequence_lengths(collect_records(packed_df), 2048)
    actual = Counter()
    for sequence in collect_records(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for offset, length, doc_id, piece in (p.values() for p in sequence["pieces"]):
            actual[doc_id, piece, *ids[offset : offset + length]] += 1
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (n, start // 2048, *ids[start : start + 2048])
        for n, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    )


def test_merging_underfull_bins_compensates_for_small_groups(spark):
    lengths = Random(3).choices(range(1, 60), k=1500)
    pieces_df = spark.range(1).select(posexplode(lit(lengths)).alias("item", "length"))
    packed = collect_records(
        pack_pieces(pieces_df.withColumn("offset", lit("old")), 200, group_size=12)
    )
    assert sorted((p["item"], p["length"]) for p in packed) == list(enumerate(lengths))
    # Without merging, each of the 125 groups would waste half a sequence.
    assert len(check_sequence_lengths(packed, 200)) <= sum(lengths) / 200 + 20


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    packed_df = pack_pieces(
        spark.range(300).withColumn("length", lit(60)), 100, group_size=20
    )
    assert check_sequence_lengths(collect_records(packed_df), 100) == [60] * 300


def test_sample_data_packing_is_near_optimal(spark, samples):
    source_rows = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array([*reference_token_ids(row["text"]), 0], "<u4")
        for row in source_rows
    }
    pieces = collect_records(pack_sequences(spark, str(samples / "sf0.01")))
    assert all(
        p["ids_crc32"] == crc32(ids_by_doc[p["doc_id"]][p["start"] :][:2048])
        for p in pieces
    )
    lengths = check_sequence_lengths(pieces, 2048)
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 2

    histogram = collect_records(count_tokens(spark, str(samples / "sf0.01")))
    assert {r["length"]: r["n_docs"] for r in histogram} == Counter(
        len(ids) - 1 for ids in ids_by_doc.values()
    )
    assert sorted(p for row in histogram for p in row["percentiles"] or []) == list(
        range(101)
    )


@pytest.mark.parametrize("path", TOKENIZERS, ids=lambda path: path.stem)
def test_histogram_gives_exact_truncation_totals_and_quantiles(spark, path):
    rows = EDGE_CASE_ROWS + [
        (n, " ".join(generate_words(Random(n), n % 7))) for n in range(10, 31)
    ]
    lengths = sorted(len(reference_token_ids(text, path)) for _, text in rows)
    histogram_df = length_histogram(documents(spark, rows), str(path))
    for row in histogram_df.collect():
        assert (row.n_docs, row.total_tokens) == (
            lengths.count(row.length),
            sum(lengths),
        )
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)
        assert row.quantile == sum(n <= row.length for n in lengths) / len(lengths)

    limits = [*range(25), 2047, 2048, 5000, lengths[-1], 10**9]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert sorted(truncated_totals(histogram_df, limits).collect()) == [
        (
            limit,
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    quantiles = dict(length_quantiles(histogram_df, [0, 0.1, 0.5, 0.95, 1]).collect())
    assert quantiles == {
        q: lengths[i] for q, i in {0: 0, 0.1: 2, 0.5: 14, 0.95: 28, 1: 29}.items()
    }
    assert build_histogram(
        histogram_df.union(histogram_df)
    ).first().total_tokens == 2 * sum(lengths)


def test_empty_input_returns_no_pieces_or_totals(spark):
    empty_df = documents(spark, [])
    assert pack_pieces(split_into_pieces(empty_df)).isEmpty()
    assert truncated_totals(length_histogram(empty_df), [8]).isEmpty()


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_brute_force(sizes):
    bin_loads, offsets = [], []
    for size in sizes:
        bin_loads.append(0)
        offsets.append(max(load for load in bin_loads if load + size <= 20))
        bin_loads[bin_loads.index(offsets[-1])] += size
    assert pack_best_fit(sizes, 20)[1] == offsets
