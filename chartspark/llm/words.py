"""Split texts into arrays of word hashes and compute rolling hashes of word n-grams."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np

# Two odd multipliers for polynomial hashes; together they give 128 bits.
HASH_BASES = (0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B)

_STRETCH = 1 << 19
_LONG_WORD_LENGTH = 256
_WHITESPACE = re.compile(r"[ \t-\r]")
# Kana and Han, which are written without spaces.
_CJK_RANGE = range(0x3040, 0xA000)
# Except for variation selectors, all letters, marks and digits are in the first four planes.
_MAX_LETTER_CODE_POINT = 0x3FFFF


@dataclass(frozen=True)
class Words:
    """Concatenated words of a batch of texts; text ``i`` starts at index ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    _texts: Sequence[str]
    _starts: np.ndarray
    _ends: np.ndarray
    _origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's index within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], self.counts)

    def span(self, text: int, first: int, end: int) -> tuple[int, int]:
        """Return the code point span of words ``first`` to ``end - 1`` within a text."""
        word_offset = self.bounds[text]
        text_offset = self._origins[text]
        return int(self._starts[word_offset + first] - text_offset), int(
            self._ends[word_offset + end - 1] - text_offset
        )

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the original text of the words at the given indices."""
        joined = _join_texts(self._texts)
        spans = zip(self._starts[indices].tolist(), self._ends[indices].tolist())
        return [joined[start:end] for start, end in spans]


def split_verbatim_words(texts: Sequence[str]) -> Words:
    """Split texts on ASCII whitespace without any normalization."""
    return _split_words(texts, _verbatim_codes(), split_unspaced=False)


def split_casefolded_words(texts: Sequence[str]) -> Words:
    """Split into case-insensitive alphanumeric words; each Han or kana character is one word."""
    return _split_words(texts, folded_codes("LMN"), split_unspaced=True)


def rolling_hashes(
    hashes: np.ndarray, length: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Hash each window of ``length`` values, indexed by start, by doubling the window size."""
    if len(hashes) < length:
        return hashes[:0]
    window_hashes, width = hashes, 1
    for bit in f"{length:b}"[1:]:
        window_hashes = (
            window_hashes[:-width] * np.uint64(pow(base, width, 1 << 64))
            + window_hashes[width:]
        )
        width *= 2
        if bit == "1":
            window_hashes = window_hashes[:-1] * np.uint64(base) + hashes[width:]
            width += 1
    return window_hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer that maps zero to zero."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def text_start_offsets(texts: Sequence[str]) -> np.ndarray:
    """Return each text's start offset in ``iter_code_point_chunks`` output, plus an end offset."""
    return np.cumsum([1, *(len(text) + 1 for text in texts)])


def iter_code_point_chunks(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, code points) chunks of the joined texts, with whitespace at both ends."""
    joined = _join_texts(texts)
    start, last = 0, len(joined) - 1
    while True:
        end = _WHITESPACE.search(joined, min(start + _STRETCH, last)).start()
        yield start, np.frombuffer(
            joined[start : end + 1].encode("utf-32-le"), np.uint32
        )
        if end == last:
            return
        start = end


@cache
def folded_codes(categories: str) -> np.ndarray:
    """Map each code point in the Unicode ``categories`` to its lowercase hash, and others to 0."""
    codes = np.zeros(sys.maxunicode + 1, np.uint64)
    chars = [
        c
        for c in map(chr, range(_MAX_LETTER_CODE_POINT))
        if unicodedata.category(c)[0] in categories
    ]
    lowercase = np.array([ord(c.lower()[0]) for c in chars], np.uint64)
    codes[[ord(c) for c in chars]] = splitmix64(lowercase)
    return codes


@cache
def _verbatim_codes() -> np.ndarray:
    codes = splitmix64(np.arange(1, sys.maxunicode + 2, dtype=np.uint64))
    codes[list(b" \t\n\v\f\r")] = 0
    return codes


def _join_texts(texts: Sequence[str]) -> str:
    return "\n".join(["", *texts, ""])


def _split_words(
    texts: Sequence[str], codes: np.ndarray, split_unspaced: bool
) -> Words:
    parts = []
    for offset, code_points in iter_code_point_chunks(texts):
        values = codes.take(code_points)
        in_word = values != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if split_unspaced and code_points.max() >= _CJK_RANGE.start:
            is_cjk = (code_points >= _CJK_RANGE.start) & (code_points < _CJK_RANGE.stop)
            cjk_splits = (
                np.flatnonzero(in_word[1:] & in_word[:-1] & (is_cjk[1:] | is_cjk[:-1]))
                + 1
            )
            boundaries = np.sort(np.concatenate([boundaries, cjk_splits, cjk_splits]))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        parts.append(
            (_hash_words(values, starts, ends), starts + offset, ends + offset)
        )
    hashes, starts, ends = map(np.concatenate, zip(*parts))
    text_offsets = text_start_offsets(texts)
    return Words(
        hashes, np.searchsorted(starts, text_offsets), texts, starts, ends, text_offsets
    )


def _hash_words(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    use_cached_powers = len(values) <= 2 * _STRETCH
    powers, inverses = _default_powers() if use_cached_powers else _powers(len(values))
    prefix_sums = np.cumsum(values * powers[: len(values)]).take(ends - 1)
    hashes = splitmix64(
        np.diff(prefix_sums, prepend=np.uint64(0)) * inverses.take(starts)
    )
    # Use BLAKE2b for long words, which can be crafted to collide under any polynomial hash mod 2^64.
    for i in np.flatnonzero(ends - starts > _LONG_WORD_LENGTH):
        digest = blake2b(values[starts[i] : ends[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest)
    return hashes


def _powers(count: int) -> list[np.ndarray]:
    factors = HASH_BASES[1], pow(HASH_BASES[1], -1, 1 << 64)
    return [np.cumprod(np.full(count, factor, np.uint64)) for factor in factors]


@cache
def _default_powers() -> list[np.ndarray]:
    return _powers(2 * _STRETCH)
