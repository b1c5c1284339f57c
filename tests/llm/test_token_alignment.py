"""Tests for token alignment against a reference that encodes whole texts and aligns byte by byte."""

import base64
import json
import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartspark.llm import token_spans
from chartspark.llm.queries import align_tokenizers
from chartspark.llm.token_alignment import align_tokens, count_links, score_alignments
from chartspark.llm.token_spans import TokenizerPair
from tests.llm.corpus import documents, generate_words
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　\0';a9é語龘🙂�",
    "  ",
    "'s",
    "the",
    "<s>",
    "<|endoftext|>",
]
FRAGMENTS += [*".,!", " so", " it's", ". ", ",\n"]


class ReferenceTokenizerPair:
    """Reference implementation that encodes whole texts and sums token byte lengths for end offsets."""

    def __init__(self, pair: TokenizerPair) -> None:
        self.a = Tokenizer.from_str(pair.byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pair.pieces)
        ranks = (
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
            .read_text()
            .split()
        )
        self.a_bytes = list(map(base64.b64decode, ranks[::2]))

    def b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        is_byte = self.b.is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def tokens(self, text: str | None) -> list[list[tuple[int, int]]]:
        """Return the (ID, end byte offset) of every token, as one list each for tokenizers A and B."""
        a = self.a.encode(f" {text}", add_special_tokens=False).ids
        b = self.b.encode(text or "")
        token_bytes = [self.a_bytes[token_id] for token_id in a], list(
            map(self.b_bytes, b)
        )
        if not text or any(
            b"".join(parts) != f" {text}".encode() for parts in token_bytes
        ):
            return [[], []]
        return [
            list(zip(ids, accumulate(map(len, parts))))
            for ids, parts in zip((a, b), token_bytes)
        ]

    def report(self, rows: list[tuple]) -> Counter:
        tokens = [self.tokens(text) for _, text in rows]
        links = [
            [(a[0], b[0]) for a, b in set(zip(*map(owners, sides)))] for sides in tokens
        ]
        counts = Counter(pair for doc_links in links for pair in set(doc_links))
        max_counts = Counter()
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        report = Counter()
        for (doc_id, _), (a, b), doc_links in zip(rows, tokens, links):
            groups = format_aligned_groups(a, b)
            digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
            num_best_links = sum(
                counts[pair] == max_counts[pair[0]] for pair in doc_links
            )
            total_count = sum(counts[pair] for pair in doc_links)
            report[
                doc_id,
                len(a),
                len(b),
                len(groups),
                len(doc_links),
                num_best_links,
                total_count,
                digest,
            ] += 1
        return report


def owners(tokens: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the token that covers each byte offset."""
    return [
        token
        for previous, token in pairwise([(0, 0), *tokens])
        for _ in range(previous[1], token[1])
    ]


def format_aligned_groups(a_tokens: list, b_tokens: list) -> list[str]:
    shared_ends = {end for _, end in a_tokens} & {end for _, end in b_tokens}
    sides = (
        "".join(f"{n}{' ' if end in shared_ends else ','}" for n, end in s).split()
        for s in (a_tokens, b_tokens)
    )
    return list(map("|".join, zip(*sides)))


def assert_same_tokens(
    pair: TokenizerPair, reference: ReferenceTokenizerPair, texts: list[str]
) -> None:
    pair.encoder.encode(texts)
    for text in texts:
        actual = [
            list(zip(side.ids, side.ends)) for side in pair.encoder.encode([text])
        ]
        assert actual == reference.tokens(text)


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def plain(pair):
    return ReferenceTokenizerPair(pair)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.lists(st.sampled_from([*FRAGMENTS, "▁"])).map("".join)))
def test_cached_encoding_matches_whole_text_ids_and_offsets(pair, plain, texts):
    assert_same_tokens(pair, plain, texts)


def test_handles_full_cache_and_merges_across_words(pair, monkeypatch):
    config = json.loads(pair.byte_level)
    config["pre_tokenizer"]["use_regex"] = False
    config["model"]["vocab"] |= {"<|endoftext|>": 50_256, "aĠ": 50_257}
    merges = config["model"]["merges"]
    merges.insert(0, "a Ġ" if isinstance(merges[0], str) else ["a", "Ġ"])
    custom_pair = TokenizerPair(json.dumps(config), pair.pieces)
    reference = ReferenceTokenizerPair(custom_pair)
    reference.a_bytes += [b"<|endoftext|>", b"a "]
    monkeypatch.setattr(token_spans, "_MEMORY_BYTES", 0)
    assert (50_257, 3) in reference.tokens("a b")[0]
    assert_same_tokens(custom_pair, reference, ["a b", "a\nbanana a 龘 ", " ", ""])


def test_handles_merges_with_trailing_punctuation(pair):
    config = json.loads(pair.byte_level)
    config["pre_tokenizer"]["use_regex"] = False
    config["model"]["vocab"] |= {"<|endoftext|>": 50_256, "a!": 50_257}
    merges = config["model"]["merges"]
    merges.insert(0, "a !" if isinstance(merges[0], str) else ["a", "!"])
    custom_pair = TokenizerPair(json.dumps(config), pair.pieces)
    reference = ReferenceTokenizerPair(custom_pair)
    reference.a_bytes += [b"<|endoftext|>", b"a!"]
    assert (50_257, 8) in reference.tokens("banana! b")[0]
    assert_same_tokens(custom_pair, reference, ["banana! b", "a! a, a."])


def test_cache_eviction_does_not_change_tokens(pair, plain, monkeypatch):
    monkeypatch.setattr(token_spans, "_MEMORY_BYTES", 5_000)
    texts = [", ".join(generate_words(Random(n), 60, "east")) + ". " for n in range(10)]
    assert_same_tokens(TokenizerPair(pair.byte_level, pair.pieces), plain, texts)


def test_tokens_splitting_multibyte_character_get_exact_byte_spans(spark, pair):
    (row,) = align_tokens(documents(spark, [(1, "a龘")]), pair).collect()
    assert [token[1:] for token in row.a_tokens] == [(0, 2), (2, 4), (4, 5)]
    assert [token[1:] for token in row.b_tokens] == [(0, 2), (2, 3), (3, 4), (4, 5)]
    a, b = ([token.id for token in side] for side in (row.a_tokens, row.b_tokens))
    assert row.groups == f"{a[0]}|{b[0]};{a[1]}|{b[1]},{b[2]};{a[2]}|{b[3]}"
    assert set(row.links) == {
        (a[i], b[j], 1) for i, j in [(0, 0), (1, 1), (1, 2), (2, 3)]
    }


def test_handles_edge_case_rows(spark, plain, tmp_path):
    rng = Random(1)
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "x" * 30_000,
        " ".join(generate_words(rng, 30_000, "east")),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(200)]
    rows = [
        *enumerate(texts),
        *[(-1, "listed twice")] * 2,
        (-1, "same id"),
        *[(None, "no id")] * 2,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = align_tokenizers(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == plain.report(rows)


def test_scores_are_independent_of_broadcast_limit_and_tied_links_are_all_best(
    spark, pair
):
    rows = [
        (n, " ".join(generate_words(Random(n), 40, "south"))) for n in range(60)
    ] + [(60, "龘")]
    aligned_df = align_tokens(documents(spark, rows), pair, ["links"])
    expected = score_alignments(aligned_df).toArrow()
    for broadcast_limit in (0, 50):
        assert_same_rows(score_alignments(aligned_df, broadcast_limit), expected)
    assert all(
        row.is_best for row in count_links(aligned_df.where("doc_id = 60")).collect()
    )


def test_handles_empty_input_and_rejects_unknown_fields(spark, pair):
    assert score_alignments(align_tokens(documents(spark, []), pair)).isEmpty()
    with pytest.raises(ValueError, match="fields"):
        align_tokens(documents(spark, []), pair, ["text"])


def test_job_matches_reference_on_sample_data(spark, samples, plain):
    table = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    actual = align_tokenizers(spark, str(samples / "sf0.001")).collect()
    assert Counter(map(tuple, actual)) == plain.report(
        list(zip(table["doc_id"], table["text"]))
    )
