"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word k-mers."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

from chartspark.llm.words import (
    HASH_BASES,
    split_casefolded_words,
    rolling_hashes,
    splitmix64,
)

PARITY_WORDS = 32

_MAX_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class OrderMinHash:
    """A family of ``sketches`` hash functions that each sample ``sampled`` k-mers (k = ``words``).

    Two texts get the same sketch when the same k-mer occurrences have the smallest hashes in
    both and appear in the same order. If an alignment matches a fraction J of their combined
    k-mers, the collision probability is about J ** ``sampled``. An edit changes up to five k-mers,
    so J is about 0.42, 0.29 and 0.20 when 10%, 15% and 20% of the words are edited at random. With
    the defaults, the false negative rates for long texts are then 1/200,000, 1/200 and 1/12.
    """

    words: int = 5
    sampled: int = 2
    sketches: int = 64

    def __post_init__(self) -> None:
        if min(self.words, self.sampled, self.sketches) < 1:
            raise ValueError("words, sampled and sketches must be positive")

    def kmers(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's k-mer hashes in order. A text under k words is hashed as one k-mer."""
        words = split_casefolded_words(texts)
        kmer_hashes = rolling_hashes(words.hashes, self.words)
        sequences = []
        for text, start, end in zip(
            texts, words.bounds.tolist(), words.bounds[1:].tolist()
        ):
            if end - start >= self.words:
                sequences.append(kmer_hashes[start : end - self.words + 1])
            else:
                content = words.hashes[start:end] if end > start else text.encode()
                sequences.append(
                    np.frombuffer(blake2b(content, digest_size=8).digest(), np.uint64)
                )
        return sequences

    def sign(self, texts: list[str]) -> list[tuple[bytes, int, np.ndarray]]:
        """Return each text's k-mer fingerprint, number of words spanned, and sketches."""
        seeds = splitmix64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        return [
            (
                blake2b(kmers, digest_size=16).digest(),
                len(kmers) + self.words - 1,
                self._sketch(kmers, seeds),
            )
            for kmers in self.kmers(texts)
        ]

    def _sketch(self, kmers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        labelled = label_occurrences(kmers)
        keys = (labelled >> 32).astype(np.uint32)
        multipliers = (seeds | 1).astype(np.uint32)
        sample_indices = np.empty((len(seeds), min(self.sampled, len(keys))), np.intp)
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(keys))
        for start in range(0, len(seeds), batch_size):
            ranks = multipliers[start : start + batch_size, None] * keys
            row_indices = np.arange(len(ranks))
            for sample in range(sample_indices.shape[1]):
                sample_indices[start : start + batch_size, sample] = min_indices = (
                    ranks.argmin(axis=1)
                )
                ranks[row_indices, min_indices] = 0xFFFFFFFF
        sample_indices.sort(axis=1)
        sketch = seeds
        for column in labelled.take(sample_indices).T:
            sketch = sketch * np.uint64(HASH_BASES[1]) + column
        return sketch.view(np.int64)


def word_parities(texts: list[str]) -> list[np.ndarray]:
    """Return a bitmap per text marking the hash buckets that hold an odd number of its words.

    The Hamming distance between two bitmaps is a lower bound on the number of unmatched words.
    """
    num_bits = 64 * PARITY_WORDS
    words = split_casefolded_words(texts)
    labelled = (label_occurrences(words.of(row)) for row in range(len(texts)))
    buckets = ((hashes >> 32).astype(np.intp) % num_bits for hashes in labelled)
    return [
        np.packbits(np.bincount(b, minlength=num_bits) % 2).view(np.int64)
        for b in buckets
    ]


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Mix each k-mer's occurrence index into its hash so that repeats become distinct."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrence_indices = np.empty(len(kmers), np.uint64)
    run_starts = sorted_kmers.searchsorted(sorted_kmers)
    occurrence_indices[kmers.argsort(kind="stable")] = (
        np.arange(len(kmers)) - run_starts
    )
    return kmers + splitmix64(occurrence_indices)
