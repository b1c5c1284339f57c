"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chartspark.llm.words import split_verbatim_words

ID_TYPE = np.dtype("<u4")

_DEFAULT_FILE = "word_bpe_49k.json"
_PROBE_TEXT = "It's  2,048 naïve\tWORDS.\n\n(Σ, 語 and 🙂) end"
_SEPARATOR = "~"
_WORDS_PER_CALL = 500
_SLOT_BITS = 22
_POOL_BYTES = 64 << 20
_CACHE_ENTRY_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
)


def make_token_encoder(
    spark: SparkSession, tokenizer: str | None = None
) -> Callable[[list[str]], list[np.ndarray]]:
    """Return an executor-side function that encodes each text as an ``ID_TYPE`` array of ids.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. It
    defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory. No special tokens are
    added, and nothing is truncated or padded.
    """
    path = (
        Path(tokenizer)
        if tokenizer
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    )
    broadcast = spark.sparkContext.broadcast(
        _TokenizerFile(path.read_text(encoding="utf-8"))
    )
    return lambda texts: broadcast.value.encoder.encode(texts)


class CachingEncoder:
    """An encoder that caches token ids per word when the tokenizer ignores whitespace.

    About 90% of the words in a corpus are repeats, so this is several times faster than encoding
    every text. Words are keyed by their 64-bit hash in a fixed-size table whose slots point into a
    pool of ids. Tokenizers that encode whitespace bypass the cache and receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        self._by_word = len(self._separator) == 1 and np.array_equal(
            per_word_ids, self._ids(_PROBE_TEXT)
        )
        self._forget()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_word:
            return list(map(self._ids, texts))
        if len(self._pool) > _POOL_BYTES:
            self._forget()
        words = split_verbatim_words(texts)
        slots = (words.hashes >> (64 - _SLOT_BITS)).astype(np.intp)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        hashes, first_indices, inverse = np.unique(words.hashes[misses], True, True)
        new_entries = self._learn(hashes, words.spelled(misses[first_indices]))
        entries[misses], self._table[slots[misses[first_indices]]] = (
            new_entries[inverse],
            new_entries,
        )

        counts = entries["count"]
        offsets = np.cumsum(np.append(0, counts))
        pool_indices = np.repeat(entries["start"] - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        ids = np.frombuffer(self._pool, ID_TYPE).take(pool_indices)
        return [
            ids[start:end] for start, end in pairwise(offsets[words.bounds].tolist())
        ]

    def _forget(self) -> None:
        self._table, self._pool = (
            np.zeros(1 << _SLOT_BITS, _CACHE_ENTRY_DTYPE),
            bytearray(),
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        entries = np.zeros(len(words), _CACHE_ENTRY_DTYPE)
        entries["hash"] = hashes
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = slice(batch_start, batch_start + _WORDS_PER_CALL)
            ids, counts = self._ids_of_words(words[batch])
            entries["start"][batch] = (
                len(self._pool) // ID_TYPE.itemsize + counts.cumsum() - counts
            )
            entries["count"][batch] = counts
            self._pool += ids.tobytes()
        return entries

    def _ids_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word.

        Uses a single tokenizer call unless a word contains the separator.
        """
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        per_word_ids = list(map(self._ids, words))
        return np.concatenate(per_word_ids), np.array(list(map(len, per_word_ids)))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


@dataclass(frozen=True)
class _TokenizerFile:
    """Broadcast value that caches an encoder on each worker for the lifetime of the broadcast."""

    definition: str

    @cached_property
    def encoder(self) -> CachingEncoder:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return CachingEncoder(self.definition)
