"""Remove duplicate passages from a corpus using difference-cover anchors.

For any two positions, a difference cover guarantees a shift smaller than its period that maps
both into the cover. Two identical windows therefore share an anchor: a shorter word n-gram that
starts at a cover position in both. Only anchors, about a quarter of all positions, are hashed
across the corpus. Each duplicate anchor is then expanded to the windows that contain it, and only
those candidates are compared in full, using 128-bit hashes.

Both stages look for keys that occur exactly once. This is a plain aggregation with a map-side
combine, so even a passage shared by a third of the corpus causes no skew.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_list, expr, shiftright, struct

from chartspark.llm.batches import map_texts
from chartspark.llm.tables import deduplicate_by_id, store
from chartspark.llm.words import HASH_BASES, Words, rolling_hashes, split_verbatim_words

# Periods with a perfect difference cover, where each nonzero difference occurs exactly once.
_PERIODS = (1, 3, 7, 13, 21, 31)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared verbatim. Duplicates are detected on the
    original input, within and across documents, and all occurrences are removed. Returns
    ``doc_id``, the remaining ``text`` with whitespace preserved, the original ``n_words``,
    ``n_removed`` and the ``removed`` spans as code point offsets.

    Null texts become empty strings, and texts shorter than the window are unchanged. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are excluded from matching
    and left intact. Long texts are searched in full. Other columns are ignored, and empty input
    produces empty output.
    """
    anchors = Anchors.for_window(window)
    texts = documents.select(col("doc_id").cast("long"), "text")
    texts = deduplicate_by_id(texts, "doc_id", "text")

    hashes = map_texts(texts, anchors.hash_anchors, "doc_id long, at int, key long")
    unique_anchors = store(
        _unique_position_bitmaps(hashes, "lone_anchors", "key"), "anchors"
    )
    with_anchors = texts.join(unique_anchors, "doc_id", "left")
    hashes = map_texts(
        with_anchors, anchors.hash_windows, "doc_id long, at int, high long, low long"
    )
    unique_windows = _unique_position_bitmaps(hashes, "lone_windows", "high", "low")
    return map_texts(
        with_anchors.join(unique_windows, "doc_id", "left"), anchors.cut, _RESULT_SCHEMA
    )


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo ``period``."""
    covers = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in covers if len({(a - b) % period for a in c for b in c}) == period
    )


@dataclass(frozen=True)
class Anchors:
    """Per-batch steps of duplicate passage removal. Masks have one entry per word in the batch."""

    window: int
    period: int
    cover: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> "Anchors":
        """Choose the sparsest anchors spanning at least 40% of a window, so few match by chance."""
        if window < 1:
            raise ValueError("window must be positive")
        period = max(p for p in _PERIODS if window - p + 1 >= 0.4 * window)
        return cls(window, period, difference_cover(period))

    @property
    def length(self) -> int:
        return self.window - self.period + 1

    def hash_anchors(self, batch: pa.RecordBatch, texts: list[str]) -> dict:
        words = split_verbatim_words(texts)
        starts = np.flatnonzero(self._anchors(batch, words))
        keys = rolling_hashes(words.hashes, self.length)[starts].view(np.int64)
        return _to_doc_positions(batch, words, starts) | {"key": keys}

    def hash_windows(self, batch: pa.RecordBatch, texts: list[str]) -> dict:
        words = split_verbatim_words(texts)
        starts = np.flatnonzero(self._extensions(batch, words))
        high, low = (
            rolling_hashes(words.hashes, self.window, b)[starts].view(np.int64)
            for b in HASH_BASES
        )
        return _to_doc_positions(batch, words, starts) | {"high": high, "low": low}

    def cut(self, batch: pa.RecordBatch, texts: list[str]) -> dict:
        words = split_verbatim_words(texts)
        starts = np.flatnonzero(
            self._extensions(batch, words)
            & ~_bitmaps_to_mask(batch["lone_windows"], words)
        )
        row_indices = words.owners()[starts]
        is_span_start = np.diff(starts, prepend=-1) > self.window
        is_span_start |= np.diff(row_indices, prepend=-1) > 0
        ends = starts[np.roll(is_span_start, -1)] + self.window

        spans = [[] for _ in texts]
        n_removed = np.zeros(len(texts), np.int64)
        for row, start, end in zip(
            row_indices[is_span_start], starts[is_span_start], ends
        ):
            spans[row].append(
                words.span(row, start - words.bounds[row], end - words.bounds[row])
            )
            n_removed[row] += end - start
        return {
            "doc_id": batch["doc_id"],
            "text": list(map(_remove_spans, texts, spans)),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": spans,
        }

    def _anchors(self, batch: pa.RecordBatch, words: Words) -> np.ndarray:
        is_eligible = np.asarray(batch["doc_id"].is_valid()) & (
            words.counts >= self.window
        )
        max_start = np.repeat(
            np.where(is_eligible, words.counts - self.length, -1), words.counts
        )
        positions = words.positions()
        in_cover = np.bincount(self.cover, minlength=self.period) > 0
        return in_cover.take(positions % self.period) & (positions <= max_start)

    def _extensions(self, batch: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return a mask of the start positions of windows that contain a duplicate anchor."""
        is_duplicate = self._anchors(batch, words) & ~_bitmaps_to_mask(
            batch["lone_anchors"], words
        )
        prefix_sums = np.cumsum(np.pad(is_duplicate, (1, self.period - 1)))
        max_start = np.repeat(words.counts - self.window, words.counts)
        return (prefix_sums[self.period :] > prefix_sums[: len(is_duplicate)]) & (
            words.positions() <= max_start
        )


def _unique_position_bitmaps(
    hashes: DataFrame, output_column: str, *key_columns: str
) -> DataFrame:
    """Return a bitmap per document of the positions whose key is unique in the corpus."""
    key_counts = hashes.groupBy(*key_columns).agg(
        F.count("*").alias("n"),
        F.max("doc_id").alias("doc_id"),
        F.max("at").alias("at"),
    )
    blocks = key_counts.where(col("n") == 1).groupBy(
        "doc_id", shiftright("at", 6).alias("block")
    )
    bitmaps = blocks.agg(bit_or(expr("shiftleft(1L, at % 64)")).alias("bits"))
    return bitmaps.groupBy("doc_id").agg(
        collect_list(struct("block", "bits")).alias(output_column)
    )


def _bitmaps_to_mask(bitmaps: pa.ListArray, words: Words) -> np.ndarray:
    blocks, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    block_offsets = (
        np.repeat(words.bounds[:-1], bitmaps.value_lengths().fill_null(0)) + 64 * blocks
    )
    flags = np.unpackbits(bits.view(np.uint8), bitorder="little")
    block_indices, bit_indices = np.divmod(np.flatnonzero(flags), 64)
    mask = np.zeros(len(words.hashes), bool)
    mask[block_offsets[block_indices] + bit_indices] = True
    return mask


def _to_doc_positions(batch: pa.RecordBatch, words: Words, starts: np.ndarray) -> dict:
    row_indices = words.owners()[starts]
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "at": starts - words.bounds[row_indices],
    }


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
