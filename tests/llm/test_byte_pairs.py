"""Tests that byte-level BPE matches tiktoken and round-trips to the original bytes."""

import base64
import os
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chartspark.llm import byte_pairs
from chartspark.llm.byte_pairs import BytePairEncoding, decode_ids, encode_texts
from chartspark.llm.perfect_hash import PerfectHash
from chartspark.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from chartspark.llm.queries import encode_byte_pairs
from tests.llm.corpus import collect_by_id, documents, generate_words

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected():
    fields = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        .read_text()
        .split()
    )
    return make_reference_encoder(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    )


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.load()


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5000])
def test_perfect_hash_assigns_unique_slots_and_rejects_unknown_keys(size):
    keys = [b"\0" * (n % 3) + b"%d" % (n // 3) for n in range(size)]
    hash_table = PerfectHash.of(pa.array(keys))
    assert sorted(hash_table.find(pa.array(keys))) == list(range(size))
    assert set(hash_table.find(pa.array([b"", *(key + b"\0" for key in keys)]))) == {-1}
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(pa.array(keys + keys[:1]))


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \t\n\r\x1c\x85\xa0'stredllé9٣語🙂<|>")))
def test_encoding_matches_tiktoken_and_round_trips(encoding, expected, texts):
    ids = encoding.encode(texts)
    assert ids.to_pylist() == list(map(expected, texts))
    assert encoding.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(" \n'slreé1!", repeat=size)
    ]
    Random(1).shuffle(texts)
    matches = map(regex.compile(SPLIT_PATTERN).findall, texts)
    assert PreTokenizer().split(texts).to_pylist() == [
        list(map(str.encode, m)) for m in matches
    ]


def test_full_merge_cache_stays_bounded_and_does_not_change_ids(expected, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_MERGES", 20)
    text = " ".join(generate_words(Random(2), 2000, "east"))
    small_cache_bpe = BytePairEncoding.load()
    for _ in range(2):
        assert small_cache_bpe.encode([text]).to_pylist() == [expected(text)]
        assert 15 <= len(small_cache_bpe._memory) <= 20


def test_unicode_character_splitting_matches_tiktoken():
    # With these ranks, the ids show whether a character shares a pre-token with the preceding
    # letter or digit.
    merges = [
        prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(128, 256)
    ]
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(merges, 256)}
    characters = map(
        chr, [*range(0xD800), *range(0xE000, 0x1F000), *range(0x32000, 0x34000)]
    )
    text = "".join(f"a{character} 1{character} " for character in characters)
    assert BytePairEncoding(ranks).encode([text])[0].as_py() == make_reference_encoder(
        ranks
    )(text)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(a|b)+"])
def test_rank_ties_and_unreachable_tokens_match_tiktoken(pattern):
    rng = Random(1)
    for _ in range(20):
        tokens = sorted(
            {"".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(20)}
        )
        rng.shuffle(tokens)
        ranks = SINGLE_BYTE_RANKS | {
            token.encode(): 300 + 2 * n for n, token in enumerate(tokens)
        }
        texts = [
            *tokens,
            "a" * 31,
            *("".join(rng.choices("aab ", k=60)) for _ in range(20)),
        ]
        actual = BytePairEncoding(ranks, pattern).encode(texts).to_pylist()
        assert actual == list(map(make_reference_encoder(ranks, pattern), texts))


def test_handles_edge_case_rows(spark, expected):
    long_text = " ".join(generate_words(Random(1), 100_000, "east"))
    texts = [None, "", " ", "<|endoftext|>", long_text, "ab" * 40_000, "twice", "twice"]
    docs_df = documents(spark, zip([1, 2, 3, None, 5, 6, 7, 7], texts))
    bpe = BytePairEncoding.load()
    rows = decode_ids(
        encode_texts(docs_df.withColumn("ids", docs_df["key"]), bpe), bpe
    ).collect()
    assert sorted(row.text or "" for row in rows) == sorted(
        text or "" for text in texts
    )
    for row in rows:
        assert (row.ids, 4 * row.n_tokens) == (expected(row.text), len(row.ids))
        assert (row.decoded.decode(), row.key) == (row.text or "", "mine")
    assert decode_ids(encode_texts(documents(spark, []), bpe), bpe).collect() == []


def test_rejects_invalid_vocabularies_and_ids():
    with pytest.raises(ValueError, match="every byte"):
        BytePairEncoding({b"a": 0})
    sparse_bpe = BytePairEncoding(SINGLE_BYTE_RANKS | {b"ab": 300})
    for ids in (b"\1", (299).to_bytes(4, "little"), (301).to_bytes(4, "little")):
        with pytest.raises(ValueError, match="id"):
            sparse_bpe.decode(pa.array([ids]))
    assert sparse_bpe.decode(
        pa.array([b"a\0\0\0", None, b",\1\0\0"])[1:]
    ).to_pylist() == [b"", b"ab"]


def test_job_matches_tiktoken_on_sample_data(spark, samples, expected):
    results = collect_by_id(encode_byte_pairs(spark, str(samples / "sf0.01")))
    for row in pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist():
        ids = expected(row["text"])
        digests = [sha256(data).hexdigest() for data in (ids, row["text"].encode())]
        assert list(results[row["doc_id"]].values()) == [
            row["doc_id"],
            len(ids) // 4,
            *digests,
        ]
