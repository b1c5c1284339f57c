"""Detect verbatim and paraphrased benchmark items in a corpus.

Items and corpus passages are embedded in the same latent semantic space. A passage with high enough
cosine similarity to an item becomes a candidate, and the surrounding text is aligned with the item
by word-level longest common subsequence (LCS). A near-exact match is a leak. A weaker match is a
leak only if the item's answer also appears nearby. An index of the items' rare words prunes pairs
that cannot pass alignment, so only the remaining passages are embedded, and each is scored against
just a few items.

A long shared n-gram is also a leak. It may cover too little of the item to reach the cosine
threshold, so the same scan looks up every corpus n-gram in an index of item n-grams. Very short
items must match in full, and count as leaks only when their provided answer appears nearby.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    transform,
    unhex,
    xxhash64,
)

from chartspark.functions.lists import or_empty
from chartspark.llm.alignment import common_subsequence_length, find_best_window_match
from chartspark.llm.batches import decode, map_texts, text_function
from chartspark.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    fit_latent_space,
    locate_passages,
)
from chartspark.llm.probe_index import ProbeIndex, expand_ranges
from chartspark.llm.tables import store, unique_column_name
from chartspark.llm.words import Words, split_casefolded_words, rolling_hashes

_PROBE_WORDS = 2 * PASSAGE_WORDS
_PROBE_SCHEMA = (
    "item_id long, words array<long>, answer array<long>, vector array<float>, copy_cosine double, "
    "run_words long, sequel array<long>, short boolean, rarest_first array<long>"
)
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, overlap: double, answered: boolean, "
    "is_leak: boolean>>"
)
# Maximum length of a paraphrase, as a multiple of the item's length.
_STRETCH = 1.5
_NUM_KEYWORDS = 3
_COSINE_BATCH_SIZE = 1 << 13
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for matching a document span to an item. Overlaps are fractions of its words.

    ``cosine_share`` is the fraction of a verbatim copy's cosine similarity that a passage needs to
    become a candidate. An exact match of ``excerpt_words`` consecutive words, or of all words of a
    shorter item, is a leak regardless of similarity. Items with fewer than ``min_words`` words are
    inconclusive on their own: they must match in full, with the provided answer shortly before or
    after. Without the answer, the match is reported but not counted as a leak.
    """

    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.6
    answer_overlap: float = 0.6
    cosine_share: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    answer: str | None = None,
    rank: int = 128,
    probes_per_block: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and ``leaks`` for every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``answer`` names the answer column and
    defaults to "answer" if that column exists. When an answer is missing, the rarest words in the
    item's second half are used instead. Items over 64 words are split into equal-sized probes; a
    match on any probe counts, as does an excerpt spanning a probe boundary. Probes (about 2 KB
    each) are broadcast in blocks of roughly ``probes_per_block``, with one corpus scan per block.
    Each leak contains the item ID, a span in code points, its ``overlap`` and an ``answered`` flag.
    ``short_item_ids`` lists items that are too short to be conclusive and matched in full without
    their answer.

    Matching ignores case and punctuation. Null or empty texts on either side never match, and long
    texts are not truncated. An empty benchmark flags no documents, and an empty corpus returns no
    rows. Null and duplicate IDs are passed through, duplicate items are reported once, and other
    columns are ignored.
    """
    search = _Search.prepare(
        documents, benchmark, criteria, answer, rank, probes_per_block
    )
    matched_df = search.with_matches(documents.select("doc_id", "text"), "matches")
    leaks = transform(
        F.filter("matches", _is_leak), lambda match: match.dropFields("is_leak")
    )
    short_item_ids = F.filter("matches", lambda match: ~_is_leak(match))["item_id"]
    return matched_df.withColumn("leaks", array_sort(array_distinct(leaks))).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        "leaks",
        array_sort(array_distinct(short_item_ids)).alias("short_item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    answer: str | None = None,
    rank: int = 128,
    probes_per_block: int = 20_000,
) -> DataFrame:
    """Drop rows that ``find_leaks`` flags as contaminated, preserving all input columns."""
    search = _Search.prepare(
        documents, benchmark, criteria, answer, rank, probes_per_block
    )
    col_name = unique_column_name(documents, "matches")
    return (
        search.with_matches(documents, col_name)
        .where(~exists(col_name, _is_leak))
        .drop(col_name)
    )


def _is_leak(match: Column) -> Column:
    return match["is_leak"]


@dataclass(frozen=True, eq=False)
class _Search:
    """Search state: the latent space fitted on the corpus and the embedded benchmark probes."""

    space: Broadcast
    probes: DataFrame
    blocks: int
    criteria: LeakCriteria

    @classmethod
    def prepare(
        cls,
        documents: DataFrame,
        benchmark: DataFrame,
        criteria: LeakCriteria,
        answer: str | None,
        rank: int,
        probes_per_block: int,
    ) -> "_Search":
        space = documents.sparkSession.sparkContext.broadcast(
            fit_latent_space(documents, rank)
        )
        answer = answer or ("answer" if "answer" in benchmark.columns else None)
        answer_col = (
            (col(answer) if answer else lit(None)).cast("string").alias("answer")
        )
        items_df = benchmark.select(col("item_id").cast("long"), "text", answer_col)
        probes_df = map_texts(
            items_df,
            lambda batch, texts: _probes(batch, texts, space.value, criteria),
            _PROBE_SCHEMA,
        )
        hashed_df = probes_df.withColumn(
            "draw", xxhash64(monotonically_increasing_id())
        )
        probes_df = store(hashed_df, "probes")
        return cls(
            space,
            probes_df,
            max(1, math.ceil(probes_df.count() / probes_per_block)),
            criteria,
        )

    def with_matches(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with each text's matches. A single probe block needs no shuffle."""
        if self.blocks == 1:
            return df.withColumn(output_col, self._leaks_of(self._block(0)))
        digest = unhex(sha2("text", 256))
        hits_df = reduce(
            DataFrame.union, (self._hits(df, digest, i) for i in range(self.blocks))
        )
        leaks_df = store(
            hits_df.groupBy("digest").agg(collect_list("leak").alias("all")), "leaks"
        )
        joined_df = df.join(leaks_df, digest == leaks_df["digest"], "left")
        return joined_df.select(df["*"], or_empty(leaks_df["all"]).alias(output_col))

    def _hits(self, df: DataFrame, digest: Column, block_id: int) -> DataFrame:
        """Materialise one block's matches and destroy its broadcast before the next is loaded."""
        block = self._block(block_id)
        hits_df = df.select("text", explode(self._leaks_of(block)).alias("leak"))
        stored_df = store(
            hits_df.select(digest.alias("digest"), "leak").distinct(), "hits"
        )
        block.destroy()
        return stored_df

    def _block(self, block_id: int) -> Broadcast:
        probes = self.probes.where(pmod("draw", lit(self.blocks)) == block_id).toArrow()
        return self.probes.sparkSession.sparkContext.broadcast(
            _ProbeBlock(probes, self.criteria)
        )

    def _leaks_of(self, block: Broadcast) -> Column:
        space = self.space
        spark = self.probes.sparkSession
        search_udf = text_function(
            spark, lambda texts: block.value.search(texts, space.value), _MATCHES_SCHEMA
        )
        return search_udf("text")


def _probes(
    items: pa.RecordBatch, texts: list[str], space: LatentSpace, criteria: LeakCriteria
) -> dict:
    words = split_casefolded_words(texts)
    item_rows = []
    probe_texts = []
    continuations = []
    is_short = words.counts < criteria.min_words
    ngram_sizes = np.where(
        is_short, words.counts, np.minimum(words.counts, criteria.excerpt_words)
    )
    for row, num_words in enumerate(words.counts):
        boundaries = np.linspace(
            0, num_words, math.ceil(num_words / _PROBE_WORDS) + 1
        ).astype(int)
        for start, end in pairwise(boundaries):
            item_rows.append(row)
            probe_texts.append(texts[row][slice(*words.span(row, start, end))])
            continuations.append(words.of(row)[end : end + ngram_sizes[row] - 1])
    probes = split_casefolded_words(probe_texts)
    item_answers = split_casefolded_words(decode(items["answer"]))
    vectors, norms = space.embed_whole(probes)
    sequences = [probes.of(probe) for probe in range(len(probe_texts))]
    answers = [
        (
            item_answers.of(row)
            if item_answers.counts[row] or is_short[row]
            else _select_keywords(sequence, space)
        )
        for row, sequence in zip(item_rows, sequences)
    ]
    return {
        "item_id": items["item_id"].take(np.array(item_rows, np.int64)),
        "words": [sequence.view(np.int64) for sequence in sequences],
        "answer": [sequence.view(np.int64) for sequence in answers],
        "vector": list(vectors),
        # Even a verbatim copy scores below 1: a low-norm probe makes up only part of its passage,
        # and a long probe extends beyond it.
        "copy_cosine": np.clip(norms / space.passage_norm, 0.3, 0.7).astype(np.float64),
        "run_words": ngram_sizes[item_rows],
        # An n-gram belongs to the probe it starts in, but may extend into the following words.
        "sequel": [sequence.view(np.int64) for sequence in continuations],
        "short": is_short[item_rows],
        "rarest_first": [
            s[(-space.rarity(s)).argsort()].view(np.int64) for s in sequences
        ],
    }


def _select_keywords(words: np.ndarray, space: LatentSpace) -> np.ndarray:
    second_half = words[len(words) // 2 :]
    return second_half[
        np.sort(space.rarity(second_half).argsort(kind="stable")[-_NUM_KEYWORDS:])
    ]


class _NgramIndex:
    """Index of all ``length``-word n-grams in a set of probes, sorted by hash."""

    def __init__(self, length: int, words_by_probe: dict[int, np.ndarray]) -> None:
        ngrams = [
            np.unique(rolling_hashes(words, length))
            for words in words_by_probe.values()
        ]
        hashes = np.concatenate(ngrams)
        order = hashes.argsort()
        self._length, self._hashes = length, hashes[order]
        self._probes = np.repeat(
            list(words_by_probe), [len(group) for group in ngrams]
        )[order]
        # Prefilter on the high hash bits so that most corpus n-grams skip the binary search.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - _PREFILTER_BITS)] = True

    def quotes(self, words: Words) -> list[tuple[int, int, int, int]]:
        """Merge overlapping n-gram matches into ``(row, probe, start, end)`` word spans."""
        ngrams = rolling_hashes(words.hashes, self._length)
        offsets = np.flatnonzero(self._sieve[ngrams >> (64 - _PREFILTER_BITS)])
        lows, highs = (
            self._hashes.searchsorted(ngrams[offsets], side)
            for side in ("left", "right")
        )
        rows = words.bounds.searchsorted(offsets, "right") - 1
        is_match = (lows < highs) & (offsets + self._length <= words.bounds[rows + 1])
        hits = np.column_stack([rows, offsets - words.bounds[rows], lows, highs])[
            is_match
        ]
        spans_by_pair: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for row, start, low, high in hits.tolist():
            for probe in self._probes[low:high].tolist():
                spans = spans_by_pair.setdefault((row, probe), [])
                merged_start = (
                    spans.pop()[0] if spans and start < spans[-1][1] else start
                )
                spans.append((merged_start, start + self._length))
        return [
            (*pair, *span) for pair, spans in spans_by_pair.items() for span in spans
        ]


def _overlaps_any(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Return whether ``[start, end)`` overlaps any of the sorted, disjoint ``spans``."""
    idx = bisect_right(spans, start, key=lambda span: span[1])
    return idx < len(spans) and spans[idx][0] < end


@dataclass(frozen=True)
class _ProbeBlock:
    """A size-bounded block of benchmark probes to match against batches of documents."""

    probes: pa.Table
    criteria: LeakCriteria

    def search(self, texts: list[str], space: LatentSpace) -> list[list[tuple]]:
        matches: list[list[tuple]] = [[] for _ in texts]
        if not len(self.probes):
            return matches
        words = split_casefolded_words(texts)
        for row, probe, start, end, *details in self._matches(words, space):
            item_id = self.probes["item_id"][probe].as_py()
            matches[row].append((item_id, *words.span(row, start, end), *details))
        return matches

    def _matches(self, words: Words, space: LatentSpace) -> Iterator[tuple]:
        """Yield candidates that pass alignment, then n-gram matches that do not overlap them."""
        aligned_spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for row, start, probe in self._candidates(words, space):
            prev_end = (
                aligned_spans[row, probe][-1][1] if (row, probe) in aligned_spans else 0
            )
            if start >= prev_end and (
                match := self._verify(probe, words.of(row), start, prev_end)
            ):
                aligned_spans.setdefault((row, probe), []).append(match[:2])
                yield row, probe, *match
        for index in self._run_indexes:
            for row, probe, span_start, span_end in index.quotes(words):
                is_duplicate = _overlaps_any(
                    aligned_spans.get((row, probe), []), span_start, span_end
                )
                if not is_duplicate and (
                    match := self._verify_quote(
                        probe, words.of(row), span_start, span_end
                    )
                ):
                    yield row, probe, *match

    def _candidates(
        self, words: Words, space: LatentSpace
    ) -> list[tuple[int, int, int]]:
        """Return sorted ``(row, start, probe)`` tuples for passages meeting the cosine cutoff."""
        (rows, starts), (_, widths), candidates = (
            locate_passages(words),
            self._limits,
            set(),
        )
        offsets = words.bounds[rows] + starts
        num_probes = len(self.probes)
        for probes, positions in self._index.places(words.hashes):
            lows = offsets.searchsorted(positions - widths[probes] - PASSAGE_WORDS)
            hits, nearby = expand_ranges(
                lows, offsets.searchsorted(positions + widths[probes], "right")
            )
            pairs = np.unique(nearby * num_probes + probes[hits])
            for i in range(0, len(pairs), _COSINE_BATCH_SIZE):
                passage_ids, probe_ids = np.divmod(
                    pairs[i : i + _COSINE_BATCH_SIZE], num_probes
                )
                locations = rows[passage_ids], starts[passage_ids]
                products = (
                    space.embed_passages(words, *locations)
                    * self._scaled_vectors[probe_ids]
                )
                similar = np.column_stack([*locations, probe_ids])[
                    products.sum(axis=1) >= 1
                ]
                candidates.update(map(tuple, similar.tolist()))
        return sorted(candidates)

    def _verify(
        self, probe: int, doc_words: np.ndarray, start: int, prev_end: int
    ) -> tuple | None:
        """Align a probe near a passage; return the span, overlap and answer/leak flags, or None."""
        probe_words = self._words[probe]
        criteria = self.criteria
        min_matches, width = (int(limits[probe]) for limits in self._limits)
        offset = max(prev_end, start - width)
        context = doc_words[offset : start + PASSAGE_WORDS + width]
        if (context[:, None] == probe_words).any(axis=0).sum() < min_matches:
            return None
        lcs_length, match_start, match_end = find_best_window_match(
            probe_words, context, width
        )
        has_answer = self._answered(
            probe, doc_words, offset + match_start, offset + match_end
        )
        overlap = lcs_length / len(probe_words)
        if lcs_length >= min_matches and (
            has_answer or overlap >= criteria.copy_overlap
        ):
            return offset + match_start, offset + match_end, overlap, has_answer, True
        return None

    def _verify_quote(
        self, probe: int, doc_words: np.ndarray, start: int, end: int
    ) -> tuple | None:
        """Verify a span found by n-gram hash lookup. The result has the format of ``_verify``."""
        lcs_length = common_subsequence_length(
            self._quotable(probe), doc_words[start:end]
        )
        has_answer = self._answered(probe, doc_words, start, end)
        if lcs_length < self._run_words[probe]:
            return None
        overlap = min(1.0, lcs_length / len(self._words[probe]))
        return start, end, overlap, has_answer, has_answer or not self._short[probe]

    def _answered(
        self, probe: int, doc_words: np.ndarray, start: int, end: int
    ) -> bool:
        answer = self._answers[probe]
        if not len(answer):
            return False
        min_matches = self.criteria.answer_overlap * len(answer)
        margin = PASSAGE_WORDS + len(answer)
        windows = [doc_words[start : end + margin]]
        if self._short[probe]:
            # Exclude the question itself, which may list the answer as one of its choices.
            windows = [
                doc_words[max(0, start - margin) : start],
                doc_words[end : end + margin],
            ]
        return any(
            common_subsequence_length(answer, window) >= min_matches
            for window in windows
        )

    def _quotable(self, probe: int) -> np.ndarray:
        continuation = self.probes["sequel"][probe].values.to_numpy()
        return np.concatenate([self._words[probe], continuation.view(np.uint64)])

    @cached_property
    def _limits(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-probe minimum matching word count and maximum window width for a paraphrase."""
        sizes = np.array([len(words) for words in self._words])
        criteria = self.criteria
        min_matches = np.maximum(
            max(1, criteria.min_words), criteria.paraphrase_overlap * sizes
        )
        return np.ceil(min_matches).astype(int), np.ceil(_STRETCH * sizes).astype(int)

    @cached_property
    def _index(self) -> ProbeIndex:
        rarest_first = [
            words.view(np.uint64) for words in self.probes["rarest_first"].to_numpy()
        ]
        return ProbeIndex(rarest_first, *self._limits)

    @cached_property
    def _run_indexes(self) -> list[_NgramIndex]:
        by_length: dict[int, dict[int, np.ndarray]] = {}
        for probe, length in enumerate(self._run_words):
            by_length.setdefault(length, {})[probe] = self._quotable(probe)
        return [_NgramIndex(length, words) for length, words in by_length.items()]

    @cached_property
    def _run_words(self) -> list[int]:
        return self.probes["run_words"].to_pylist()

    @cached_property
    def _short(self) -> list[bool]:
        return self.probes["short"].to_pylist()

    @cached_property
    def _scaled_vectors(self) -> np.ndarray:
        """Probe embeddings, one per row, each divided by its candidate cosine threshold."""
        vectors = self.probes["vector"].combine_chunks().flatten().to_numpy()
        thresholds = self.criteria.cosine_share * self.probes["copy_cosine"].to_numpy()
        matrix = vectors.reshape(len(thresholds), len(vectors) // len(thresholds))
        return matrix / thresholds[:, None].astype(np.float32)

    @cached_property
    def _words(self) -> list[np.ndarray]:
        return [words.view(np.uint64) for words in self.probes["words"].to_numpy()]

    @cached_property
    def _answers(self) -> list[np.ndarray]:
        return [words.view(np.uint64) for words in self.probes["answer"].to_numpy()]
