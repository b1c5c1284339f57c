"""Find candidate positions for benchmark items without checking every item at every position.

If a match may omit at most k of an item's words, then three of the item's k + 3 rarest words must
occur close together. Only those words are indexed, and they seldom occur in a corpus. The few
positions that pass this filter are then checked for enough overlap with all the item's words. Both
filters follow from the definition of a match, so there are no false negatives.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_RARE_HITS = 3
_PREFILTER_BITS = 22
_HITS_AT_ONCE = 1 << 18
_POSITION_BITS = 32


class ProbeIndex:
    """An inverted index of probes, each needing ``min_matches`` words in a ``widths`` window."""

    def __init__(
        self,
        rarest_first: list[np.ndarray],
        min_matches: np.ndarray,
        widths: np.ndarray,
    ):
        sizes = np.array([len(words) for words in rarest_first])
        self._words = np.concatenate(rarest_first)
        self._bounds = np.cumsum([0, *sizes])
        self._needed = min_matches
        self._widths = widths
        self._hits = np.minimum(min_matches, _RARE_HITS)
        prefix_lengths = np.where(
            min_matches <= sizes, sizes - min_matches + self._hits, 0
        )
        probes, word_indices = expand_ranges(
            self._bounds[:-1], self._bounds[:-1] + prefix_lengths
        )
        slots = _prefilter_slots(self._words[word_indices])
        self._probes = probes[slots.argsort()]
        counts = np.bincount(slots + 1, minlength=(1 << _PREFILTER_BITS) + 1)
        self._starts = np.cumsum(counts, dtype=np.int32)

    def places(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probes, positions); every match covers a position of its probe."""
        slots = _prefilter_slots(words)
        posting_starts = self._starts[slots]
        posting_ends = self._starts[slots + 1]
        batch_starts = np.flatnonzero(
            np.diff(
                np.cumsum(posting_ends - posting_starts) // _HITS_AT_ONCE, prepend=-1
            )
        )
        occurrences = np.append(
            np.sort(_word_position_keys(words, np.arange(len(words)))), ~np.uint64(0)
        )
        for start, end in pairwise([*batch_starts, len(words)]):
            batch = slice(start, end + self._widths.max())
            positions, postings = expand_ranges(
                posting_starts[batch], posting_ends[batch]
            )
            hits = np.sort(
                self._probes[postings] << _POSITION_BITS | (positions + start)
            )
            probes = hits >> _POSITION_BITS
            padded = np.append(hits, [np.iinfo(np.int64).max] * _RARE_HITS)
            spans = padded[np.arange(len(hits)) + self._hits[probes] - 1] - hits
            candidates = np.flatnonzero(spans < self._widths[probes])
            probes = probes[candidates]
            positions = hits[candidates] & ((1 << _POSITION_BITS) - 1)
            has_min_matches = self._hold_enough(
                occurrences, probes, positions, spans[candidates]
            )
            yield probes[has_min_matches], positions[has_min_matches]

    def _hold_enough(
        self,
        occurrences: np.ndarray,
        probes: np.ndarray,
        positions: np.ndarray,
        spans: np.ndarray,
    ) -> np.ndarray:
        widths = self._widths[probes]
        candidate_indices, word_indices = expand_ranges(
            self._bounds[probes], self._bounds[probes + 1]
        )
        window_starts = np.maximum(0, positions + spans - widths + 1)
        search_keys = _word_position_keys(
            self._words[word_indices], window_starts[candidate_indices]
        )
        distances = occurrences[occurrences.searchsorted(search_keys)] - search_keys
        in_window = (
            distances
            < (positions + widths - window_starts).astype(np.uint64)[candidate_indices]
        )
        return (
            np.bincount(candidate_indices[in_window], minlength=len(probes))
            >= self._needed[probes]
        )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )


def _prefilter_slots(words: np.ndarray) -> np.ndarray:
    return (words >> (64 - _PREFILTER_BITS)).astype(np.intp)


def _word_position_keys(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build integer keys that sort by word and then by position."""
    return words >> _POSITION_BITS << _POSITION_BITS | positions.astype(np.uint64)
