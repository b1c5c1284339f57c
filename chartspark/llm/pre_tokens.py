"""Split texts into the pre-tokens that a byte-level BPE encodes independently.

Custom patterns are matched one text at a time. With the default pattern, whether a match starts at
a character depends only on the neighbouring character classes, so a whole batch is split with a
few vectorized comparisons and no pre-token is materialized as a Python string.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes and character classes that the pattern distinguishes.
_CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_RUN_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _WHITE: r"\s+"}
_NONCHARACTER = chr(0xFFFF)


class PreTokenizer:
    """A regex pre-tokenizer that follows the Unicode tables of the ``tiktoken`` library."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        self._too_new = _tiktoken_unassigned_pattern()
        self._kinds = _character_classes() if pattern == SPLIT_PATTERN else None

    def split(self, texts: list[str]) -> pa.ListArray:
        """Return each text's pre-tokens as bytes."""
        if self._kinds is None:
            return pa.array(map(self._matches, texts), pa.list_(pa.binary()))
        joined = "".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_offsets = _default_split_offsets(
            code_points, self._kinds.take(code_points), bounds
        )
        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        byte_offsets = (
            np.flatnonzero(data & 0xC0 != 0x80).take(char_offsets).astype(np.int32)
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(pa.binary(), len(char_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(char_offsets.searchsorted(bounds), pre_tokens)

    def _matches(self, text: str) -> list[str]:
        matches = self._pattern.finditer(regex.sub(self._too_new, _NONCHARACTER, text))
        return [text[slice(*match.span())] for match in matches]


def _default_split_offsets(
    code_points: np.ndarray, char_classes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the start of each ``SPLIT_PATTERN`` match in the joined texts, plus the end offset."""
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[bounds] = True
    is_boundary = is_text_start.copy()
    class_changes = char_classes[1:] != char_classes[:-1]
    # A run of one class includes a preceding space, so whitespace splits before its last character.
    is_boundary[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_boundary[:-2] |= (
        class_changes & (char_classes[:-1] == _WHITE) & ~is_text_start[1:-1]
    )

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_start[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    masked_chars = regex.sub(_tiktoken_unassigned_pattern(), _NONCHARACTER, characters)
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in _RUN_PATTERNS.items():
        for match in regex.finditer(pattern, masked_chars):
            char_classes[slice(*match.span())] = char_class
    return char_classes


@cache
def _tiktoken_unassigned_pattern() -> str:
    """Build a pattern for characters assigned in ``regex`` but unassigned in tiktoken's engine.

    A newly assigned letter ends a word in tiktoken, so it must do the same here. Both libraries
    are used only for their Unicode tables.
    """
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), np.arange(0xD800, 0xE000), True
    )
    assigned = regex.sub(
        r"[\p{Cn}\p{Co}]+", "", code_points.astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_filter = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unassigned = (
        bytes(unassigned_filter.encode_ordinary(assigned)).decode() + _NONCHARACTER
    )
    code_points = np.array(sorted(map(ord, unassigned)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
