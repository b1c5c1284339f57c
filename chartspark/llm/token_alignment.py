"""Align the tokens of two tokenizers for cross-tokenizer model distillation.

Two tokens are linked if their byte ranges overlap. Token boundaries shared by both tokenizers split
a text into groups. Link counts over a corpus give the best match in tokenizer B for each token id
in tokenizer A.
"""

from collections.abc import Sequence
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    length,
    monotonically_increasing_id,
    when,
)

from chartspark.llm.batches import text_function
from chartspark.llm.ragged import concat_by_bounds
from chartspark.llm.tables import store, unique_column_name
from chartspark.llm.token_spans import ID_BITS, TokenizerPair, Tokens

FIELDS = {
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "long"),
    **dict.fromkeys(
        ["a_tokens", "b_tokens"], "array<struct<id: int, start: long, end: long>>"
    ),
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, times: int>>",
}

_PAIR_KEYS = ["a_id", "b_id"]
# Separators, in order: between ids, after a group's A ids, after its B ids, after the last group.
_SEPARATORS = ",", "|", ";", ""
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    fields: Sequence[str] = tuple(FIELDS),
) -> DataFrame:
    """Align each text, prefixed with a space, and return ``doc_id`` and the requested ``fields``.

    ``a_tokens`` and ``b_tokens`` hold each token's byte range. ``groups`` lists the ids by group,
    e.g. ``a1,a2|b1;a3|b2,b3``. ``links`` holds each distinct id pair with its count in ``times``.
    The remaining fields are counts of these. Spark cannot prune unused fields, so request only
    those you need.

    Texts are encoded without truncation, and special token strings are treated as plain text. A
    text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte
    for byte. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output. There is no shuffle, and only the two tokenizer files are broadcast.
    """
    if not fields or set(fields) - set(FIELDS):
        raise ValueError(f"fields must be some of {', '.join(FIELDS)}")
    spark = documents.sparkSession
    broadcast_tokenizers = spark.sparkContext.broadcast(
        TokenizerPair(tokenizers.byte_level, tokenizers.pieces)
    )

    def align_batch(texts: list[str]) -> pa.Array:
        alignment = _Alignment(*broadcast_tokenizers.value.encoder.encode(texts))
        return pa.StructArray.from_arrays(
            [getattr(alignment, name)() for name in fields], fields
        )

    schema = f"struct<{', '.join(f'{name}: {FIELDS[name]}' for name in fields)}>"
    aligned = documents.select(
        "doc_id", text_function(spark, align_batch, schema)("text").alias("aligned")
    )
    return aligned.select("doc_id", "aligned.*")


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each linked (``a_id``, ``b_id``) pair as ``n_documents``.

    ``is_best`` flags the most frequent pair per ``a_id``, including ties. B's vocabulary size
    bounds each window partition, even for a very frequent ``a_id``.
    """
    pairs = (
        aligned.select(inline("links"))
        .groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("n_documents"))
    )
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return pairs.withColumn("is_best", col("n_documents") == max_count)


def score_alignments(aligned: DataFrame, broadcast_pairs: int = 500_000) -> DataFrame:
    """Replace each row's ``links`` with two scores of how common they are in the corpus.

    ``n_best`` counts the links whose pair ``is_best``, and ``count_sum`` sums ``n_documents`` over
    all links; both are 0 for rows without links. Every row counts as a separate document,
    including duplicates. At most ``broadcast_pairs`` of the most frequent pairs are broadcast, so
    the shuffle join on the remaining pairs has no hot keys.
    """
    row_id_column = unique_column_name(aligned, "row")
    indexed = store(
        aligned.withColumn(row_id_column, monotonically_increasing_id()), "aligned"
    )
    links = indexed.select(row_id_column, inline("links"))
    link_counts = _with_counts(
        links, store(count_links(indexed), "pairs"), broadcast_pairs
    )
    aggregations = {
        "n_best": F.sum(when(col("is_best"), col("times"))),
        "count_sum": F.sum(col("n_documents") * col("times")),
    }
    scores = link_counts.groupBy(row_id_column).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        indexed.drop("links", *aggregations)
        .join(scores, row_id_column, "left")
        .drop(row_id_column)
        .fillna(0, list(aggregations))
    )


def _with_counts(links: DataFrame, pairs: DataFrame, broadcast_pairs: int) -> DataFrame:
    bit_length = length(F.bin("n_documents"))
    histogram = dict(sorted(pairs.groupBy(bit_length).count().collect(), reverse=True))
    cumulative_counts = zip(histogram, accumulate(histogram.values()))
    rare_bit_lengths = [
        bits for bits, total in cumulative_counts if total > broadcast_pairs
    ]
    hot_pairs = broadcast(pairs.where(~bit_length.isin(rare_bit_lengths)))
    hot_links = links.join(hot_pairs, _PAIR_KEYS)
    if not rare_bit_lengths:
        return hot_links
    return hot_links.unionByName(
        links.join(hot_pairs, _PAIR_KEYS, "left_anti").join(pairs, _PAIR_KEYS)
    )


class _Alignment:
    """Alignment of a batch of texts. Each name in ``FIELDS`` is a method with a result per text."""

    def __init__(self, a: Tokens, b: Tokens) -> None:
        self._a, self._b = a, b
        self._marks = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
        self._marks[a.ends] = _A_ENDS
        self._marks[b.ends] |= _B_ENDS

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_bounds[0].searchsorted(self._a.bounds))

    def n_links(self) -> np.ndarray:
        return self.n_a() + self.n_b() - self.n_groups()

    def a_tokens(self) -> pa.Array:
        return _to_span_array(self._a)

    def b_tokens(self) -> pa.Array:
        return _to_span_array(self._b)

    def groups(self) -> pa.Array:
        a, b, (a_bounds, b_bounds) = self._a, self._b, self._group_bounds
        label_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        label_indices[
            np.arange(len(a.ids)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))
        ] = a.ids
        label_indices[
            np.arange(len(b.ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))
        ] = b.ids
        labels = _build_token_labels(int(label_indices.max(initial=0)).bit_length())
        bounds = a.bounds + b.bounds
        label_indices *= len(_SEPARATORS)
        label_indices[a_bounds[1:] + b_bounds[:-1] - 1] += 1
        label_indices[a_bounds[1:] + b_bounds[1:] - 1] += 2
        label_indices[np.unique(bounds[bounds > 0]) - 1] += 1
        return concat_by_bounds(labels.take(label_indices), bounds)

    def links(self) -> pa.Array:
        """Return each text's linked id pairs with their counts.

        Each interval between consecutive boundaries from either tokenizer is the overlap of
        exactly one A token and one B token.
        """
        end_flags = self._marks[self._marks != 0]
        text_indices = np.arange(len(self._a.bounds))
        keys = np.repeat(text_indices[:-1], self.n_links())
        for tokens, flag in (self._a, _A_ENDS), (self._b, _B_ENDS):
            is_token_end = end_flags & flag != 0
            keys = keys << ID_BITS | tokens.ids.take(
                np.cumsum(is_token_end) - is_token_end
            )
        keys, counts = np.unique(keys, return_counts=True)
        ids = [keys >> shift & ((1 << ID_BITS) - 1) for shift in (ID_BITS, 0)]
        columns = [values.astype(np.int32) for values in (*ids, counts)]
        pairs = pa.StructArray.from_arrays(columns, [*_PAIR_KEYS, "times"])
        return pa.ListArray.from_arrays(
            keys.searchsorted(text_indices << 2 * ID_BITS), pairs
        )

    @cached_property
    def _group_bounds(self) -> list[np.ndarray]:
        """For each tokenizer, the index of each group's first token, followed by the end index."""
        group_end_masks = (
            self._marks.take(tokens.ends) == _BOTH_END for tokens in (self._a, self._b)
        )
        return [np.append(0, np.flatnonzero(mask) + 1) for mask in group_end_masks]


def _to_span_array(tokens: Tokens) -> pa.Array:
    offsets = np.append(0, tokens.ends)
    text_starts = np.repeat(offsets[tokens.bounds[:-1]], np.diff(tokens.bounds))
    columns = [tokens.ids, offsets[:-1] - text_starts, offsets[1:] - text_starts]
    spans = pa.StructArray.from_arrays(columns, ["id", "start", "end"])
    return pa.ListArray.from_arrays(tokens.bounds, spans)


@cache
def _build_token_labels(id_bits: int) -> pa.Array:
    return pa.array(
        f"{token_id}{sep}" for token_id in range(1 << id_bits) for sep in _SEPARATORS
    )
