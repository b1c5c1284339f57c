"""Tokenize texts with two tokenizers and compute each token's end offset in bytes.

Both libraries report character offsets, which are too coarse for byte-level and byte-fallback
tokens that end inside a multi-byte character. Such an end offset is computed by taking the next
exact offset and subtracting the decoded byte lengths of the tokens in between.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartspark.llm.ragged import flatten_bytes

ID_BITS = 20

_DEFAULT_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A word starts at a space or line feed that is not preceded by whitespace.
_WORD = r"\s+\S*(?:[^\S \n]\s*\S*)*"
_CROSS_WORD_PATTERN = r"[^\s\N{REPLACEMENT CHARACTER}][ \n]"
# Trailing punctuation is split off as its own word, to avoid caching every word/punctuation pair.
_PUNCTUATION = "[.,;:!?]"
_WORD_OR_PUNCTUATION = (
    rf" \w++(?<=[A-Za-z])(?={_PUNCTUATION}?+[ \n])|{_WORD}|{_PUNCTUATION}"
)
# Split patterns, finest first, each mapped to a pattern that no vocabulary entry may match.
_SPLIT_PATTERNS = {
    _WORD_OR_PUNCTUATION: f"{_CROSS_WORD_PATTERN}|[A-Za-z]{_PUNCTUATION}",
    _WORD: _CROSS_WORD_PATTERN,
}
_PROBE_TEXT = " It's  2,048 naïve\tWORDS;\r\n\n(Σ, 語龘 and 🙂) so, to say.\nend \n"
_DUMMY_PREFIX = " x"
_WORDS_PER_CALL = 400
_SIZE_BITS = 11
_MEMORY_BYTES = 128 << 20
_ENTRY_BYTES = 150


class Tokens(NamedTuple):
    """Concatenated tokens of a batch of texts; text ``i`` starts at index ``bounds[i]``."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class _ByteLevelTokenizer:
    """Wrapper for a byte-level BPE tokenizer from the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        vocab = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.entries = [
            (t or "").translate(byte_decoder).encode("latin-1", "replace")
            for t in vocab
        ]

    def coarse_cuts(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, end offsets in characters, and a mask of the exact offsets."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = _spans_to_columns(encoding.offsets)
        return (
            np.array(encoding.ids, np.int32),
            ends,
            np.append(starts[1:], ends[-1:]) >= ends,
        )


class _SentencePieceTokenizer:
    """Wrapper for a SentencePiece model, which adds the text's leading space itself."""

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.vocab_size()))
        self._is_byte = np.array(processor.is_byte(ids))
        self.entries = [
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
            for piece, is_byte in zip(processor.id_to_piece(ids), self._is_byte)
        ]

    def coarse_cuts(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, end offsets in characters, and a mask of the exact offsets.

        Among byte-fallback tokens, only a character's last byte has a non-empty span.
        """
        encoding = self._processor.encode(text[1:], return_type="offset_mapping")
        ids, (starts, ends) = np.array(encoding["ids"], np.int32), _spans_to_columns(
            encoding["offsets"]
        )
        return ids, ends + 1, ~self._is_byte[ids] | (starts < ends)


@dataclass(frozen=True)
class TokenizerPair:
    """File contents of a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

    byte_level: str
    pieces: bytes

    @classmethod
    def load(
        cls, bpe_path: str | None = None, spm_path: str | None = None
    ) -> "TokenizerPair":
        """Read both tokenizer files, by default from the ``TOKENIZER_DIR`` directory."""
        a, b = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
            for path, default in zip((bpe_path, spm_path), _DEFAULT_FILES)
        )
        return cls(a.read_text(encoding="utf-8"), b.read_bytes())

    @cached_property
    def encoder(self) -> "SpanEncoder":
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return SpanEncoder(
            _ByteLevelTokenizer(self.byte_level), _SentencePieceTokenizer(self.pieces)
        )


class SpanEncoder:
    """Encode texts with both tokenizers, using a size-bounded cache of tokens per word.

    If no vocabulary entry crosses a word boundary, a text can be tokenized word by word, and most
    words are cache hits. Otherwise the whole text is treated as a single word.
    """

    def __init__(self, a: _ByteLevelTokenizer, b: _SentencePieceTokenizer) -> None:
        self._sides = [
            (tokenizer, pa.array(tokenizer.entries, pa.binary()))
            for tokenizer in (a, b)
        ]
        vocab = a.entries + b.entries
        if (
            max(len(a.entries), len(b.entries)) >> ID_BITS
            or max(map(len, vocab)) >> _SIZE_BITS
        ):
            raise ValueError(
                "a vocabulary has a million entries, or one of two kilobytes"
            )
        self._words = self._finest_cut(
            [entry.decode(errors="replace") for entry in vocab]
        )
        self._known, self._bytes = {}, 0

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokenize each text with a leading space added.

        A text that fails to round-trip through either tokenizer gets no tokens.
        """
        if self._bytes > _MEMORY_BYTES:
            self._forget()
        words_by_text = [self._words(f" {text}") if text else [] for text in texts]
        self._learn(set(chain.from_iterable(words_by_text)).difference(self._known))
        packed = (list(map(self._known.__getitem__, words)) for words in words_by_text)
        return self._unpack(
            [b"".join(parts) if all(parts) else b"" for parts in packed]
        )

    def _finest_cut(self, vocab: list[str]) -> Callable[[str], list[str]]:
        expected = self._unpack(self._pack([_PROBE_TEXT]))
        for pattern, cross_boundary_pattern in _SPLIT_PATTERNS.items():
            split = re.compile(pattern).findall
            by_word = self._unpack(
                [self._pack([word])[0] for word in split(_PROBE_TEXT)]
            )
            ids_match = all(
                np.array_equal(x.ids, y.ids) for x, y in zip(by_word, expected)
            )
            if ids_match and not any(
                map(re.compile(cross_boundary_pattern).search, vocab)
            ):
                return split
        return lambda text: [text]

    def _forget(self) -> None:
        """Shrink the cache to 75% of its limit, evicting the newest (likely rarest) words first."""
        while self._bytes > _MEMORY_BYTES * 3 // 4:
            self._bytes -= sum(map(len, self._known.popitem())) + _ENTRY_BYTES

    def _learn(self, uncached_words: set[str]) -> None:
        # Encode punctuation and trailing whitespace alone, or they would merge with adjacent words.
        batchable = [
            word
            for word in uncached_words
            if word[0].isspace() and not word[-1].isspace()
        ]
        batches = [[word] for word in uncached_words.difference(batchable)]
        batches += [
            batchable[i : i + _WORDS_PER_CALL]
            for i in range(0, len(batchable), _WORDS_PER_CALL)
        ]
        for words in batches:
            packed = self._pack(words)
            self._known.update(zip(words, packed))
            self._bytes += sum(map(len, chain(words, packed))) + _ENTRY_BYTES * len(
                words
            )

    def _pack(self, words: list[str]) -> list[bytes]:
        """Pack each word's tokens into 32-bit values of id, byte length and tokenizer index.

        A word that fails to round-trip yields empty bytes.
        """
        prefix = [] if words[0].startswith(" ") and words != [" "] else [_DUMMY_PREFIX]
        text = "".join(prefix + words)
        text_bytes = np.frombuffer(text.encode(), np.uint8)
        char_to_byte = np.append(
            np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes)
        )
        word_ends = char_to_byte[np.cumsum([len(word) for word in prefix + words])]
        packed_by_tokenizer = []
        for tokenizer_index, (tokenizer, vocab) in enumerate(self._sides):
            ids, char_ends, is_exact = tokenizer.coarse_cuts(text)
            decoded_bytes, decoded_offsets = flatten_bytes(vocab.take(ids))
            if not np.array_equal(decoded_bytes, text_bytes):
                return (
                    [self._pack([word])[0] for word in words]
                    if len(words) > 1
                    else [b""]
                )
            ends = _refine_end_offsets(
                char_to_byte[char_ends], is_exact, decoded_offsets[1:]
            )
            tokens = (
                ids << _SIZE_BITS | np.diff(ends, prepend=0)
            ) << 1 | tokenizer_index
            packed = tokens.astype(np.uint32).tobytes()
            word_spans = pairwise(
                [0, *(4 * ends.searchsorted(word_ends, "right")).tolist()]
            )
            packed_by_tokenizer.append([packed[start:end] for start, end in word_spans])
        return list(map(bytes.__add__, *packed_by_tokenizer))[len(prefix) :]

    @staticmethod
    def _unpack(texts: list[bytes]) -> tuple[Tokens, Tokens]:
        tokens = np.frombuffer(b"".join(texts), np.uint32)
        bounds = np.cumsum([0, *map(len, texts)]) // tokens.itemsize

        def extract_tokens(tokenizer_index: int) -> Tokens:
            indices = np.flatnonzero(tokens & 1 == tokenizer_index)
            payloads = tokens.take(indices) >> 1
            ends = np.cumsum(payloads & ((1 << _SIZE_BITS) - 1), dtype=np.intp)
            return Tokens(
                (payloads >> _SIZE_BITS).view(np.int32),
                ends,
                indices.searchsorted(bounds),
            )

        return extract_tokens(0), extract_tokens(1)


def _refine_end_offsets(
    coarse_ends: np.ndarray, is_exact: np.ndarray, decoded_ends: np.ndarray
) -> np.ndarray:
    """Compute exact byte end offsets from coarse offsets and cumulative decoded token lengths."""
    exact_indices = np.flatnonzero(is_exact)
    next_exact = np.repeat(exact_indices, np.diff(exact_indices, prepend=-1))
    return coarse_ends[next_exact] - (decoded_ends[next_exact] - decoded_ends)


def _spans_to_columns(spans: list[tuple[int, int]]) -> np.ndarray:
    return (
        np.fromiter(chain.from_iterable(spans), np.intp, 2 * len(spans))
        .reshape(-1, 2)
        .T
    )
