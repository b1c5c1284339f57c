"""Latent semantic analysis (LSA) of passages, fitted with a distributed randomised SVD.

A passage is a window of words, TF-IDF weighted and mapped to a fixed number of columns by signed
feature hashing. Term frequency is binary, so keyword stuffing cannot dominate a passage.
Given the passage matrix A and a Gaussian matrix G, one pass over the corpus accumulates the sketch
A^T A G. The Nyström method (Halko, Martinsson and Tropp, 2011) recovers the right singular
vectors and singular values from it. Array sizes depend on the parameters, not on the corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from chartspark.llm.batches import sum_over_texts
from chartspark.llm.words import Words, split_casefolded_words

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2

_TERM_BITS = 18
# A term ID's high bits encode its column and its lowest bit its sign; ID 0 is reserved for padding.
_TERMS_PER_COLUMN = 32
_NUM_TERMS = 1 << _TERM_BITS
_NUM_COLUMNS = _NUM_TERMS // _TERMS_PER_COLUMN
_OVERSAMPLING = 8
# IDF smoothing: in a small corpus, a word that occurs in every passage should still carry weight.
_UNSEEN_PASSAGES = 16
_TERM_BATCH_SIZE = 1024
_SKETCH_SLICE_BYTES = 5 << 20


@dataclass(frozen=True)
class LatentSpace:
    """Signed IDF ``weights`` per term, the projection ``basis``, and the typical passage norm."""

    weights: np.ndarray
    basis: np.ndarray
    passage_norm: float

    def embed_passages(
        self, words: Words, text_indices: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return L2-normalised embeddings for passages located by ``locate_passages``."""
        word_indices = (words.bounds[text_indices] + starts)[:, None] + np.arange(
            PASSAGE_WORDS
        )
        in_bounds = word_indices < words.bounds[text_indices + 1, None]
        terms = (
            _hashes_to_terms(words.hashes.take(word_indices, mode="clip")) * in_bounds
        )
        half_vectors = _sparse_dense_matmul(
            _deduplicate_terms(terms.reshape(-1, STRIDE)), self.weights, self.basis
        )
        return _l2_normalise(half_vectors[::2] + half_vectors[1::2])

    def embed_whole(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Embed each text as a single passage; return the unit vectors and their original norms."""
        terms = _build_term_rows(words, words.counts.max(initial=1), at_least=1)
        vectors = _sparse_dense_matmul(terms, self.weights, self.basis)
        norms = np.linalg.norm(vectors, axis=1)
        return _l2_normalise(vectors), norms

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        """Return the passage-level IDF of each word hash."""
        return np.abs(self.weights.take(_hashes_to_terms(hashes)))


def locate_passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word offset of each passage. Passages overlap by half."""
    counts = np.maximum(-(-words.counts // STRIDE) - 1, 1)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        text_indices,
        (np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices])
        * STRIDE,
    )


def fit_latent_space(texts: DataFrame, rank: int = 128, seed: int = 0) -> LatentSpace:
    """Fit at most ``rank`` dimensions to all passages in the ``text`` column, in two passes."""
    counts = sum_over_texts(texts, _count_passages, (_NUM_TERMS,))
    num_passages = counts[0]
    idf = np.log((num_passages + _UNSEEN_PASSAGES) / (counts + 0.5))
    idf[0] = 0
    weights = np.where(np.arange(_NUM_TERMS) % 2, idf, -idf).astype(np.float32)
    shape = _NUM_COLUMNS, rank + _OVERSAMPLING
    gaussian = np.random.default_rng(seed).standard_normal(shape, np.float32)
    broadcast = texts.sparkSession.sparkContext.broadcast((weights, gaussian))
    sketch = sum_over_texts(
        texts,
        lambda acc, batch: _sketch(acc, batch, *broadcast.value),
        shape,
        _SKETCH_SLICE_BYTES,
    )
    broadcast.destroy()
    components, singular_values = _principal_directions(sketch, gaussian)
    # Dominant components, such as one for a language, would make all its passages look similar, so
    # clip them to the median. Scaling up weak ones too would erase the similarity of close passages.
    singular_values = singular_values[:rank]
    median = singular_values[rank // 2] if len(singular_values) > rank // 2 else np.inf
    clipped_values = np.minimum(singular_values, median)
    basis = components[:, :rank] * (clipped_values / singular_values)
    passage_norm = (
        float(np.linalg.norm(clipped_values) / max(num_passages, 1) ** 0.5) or 1.0
    )
    return LatentSpace(weights, np.ascontiguousarray(basis, np.float32), passage_norm)


def _principal_directions(
    sketch: np.ndarray, gaussian: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate the right singular vectors and singular values of A from A^T A G and G."""
    eigenvalues, eigenvectors = np.linalg.eigh(gaussian.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[:2]


def _hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - _TERM_BITS), 1).astype(np.int32)


def _build_term_rows(words: Words, width: int, at_least: int = 0) -> np.ndarray:
    """Return one zero-padded row of distinct term IDs per chunk of ``width`` words in each text."""
    row_counts = np.maximum(-(-words.counts // width), at_least)
    first_rows = np.cumsum(row_counts) - row_counts
    terms = np.zeros((row_counts.sum(), width), np.int32)
    offsets = np.repeat(first_rows * width - words.bounds[:-1], words.counts)
    terms.reshape(-1)[np.arange(len(offsets)) + offsets] = _hashes_to_terms(
        words.hashes
    )
    return _deduplicate_terms(terms)


def _deduplicate_terms(terms: np.ndarray) -> np.ndarray:
    terms.sort(axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return terms


def _count_passages(counts: np.ndarray, texts: list[str]) -> None:
    """Accumulate per-term passage counts, storing the total passage count at padding index 0."""
    terms = _build_term_rows(split_casefolded_words(texts), PASSAGE_WORDS)
    num_passages = counts[0] + len(terms)
    np.add.at(counts, terms.reshape(-1), 1.0)
    counts[0] = num_passages


def _sparse_dense_matmul(
    terms: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply sparse TF-IDF rows by a dense matrix with one row per hashed column."""
    values = weights.take(terms)[:, None]
    columns = terms // _TERMS_PER_COLUMN
    product = np.empty((len(terms), 1, matrix.shape[1]), np.float32)
    rows_per_batch = max(1, _TERM_BATCH_SIZE // terms.shape[1])
    for start in range(0, len(terms), rows_per_batch):
        rows = slice(start, start + rows_per_batch)
        np.matmul(values[rows], matrix.take(columns[rows], axis=0), out=product[rows])
    return product[:, 0]


def _sketch(
    acc: np.ndarray, texts: list[str], weights: np.ndarray, gaussian: np.ndarray
) -> None:
    """Add A^T A G for the passages in ``texts`` to ``acc`` in place."""
    terms = _build_term_rows(split_casefolded_words(texts), PASSAGE_WORDS)
    projections = _sparse_dense_matmul(terms, weights, gaussian)
    term_row_keys = np.sort(
        (terms.astype(np.int64) << 32 | np.arange(len(terms))[:, None])[terms > 0]
    )
    values = weights.take(term_row_keys >> 32)
    rows = term_row_keys & 0xFFFFFFFF
    bounds = term_row_keys.searchsorted(
        np.arange(_NUM_COLUMNS + 1) * _TERMS_PER_COLUMN << 32
    )
    for column in np.flatnonzero(np.diff(bounds)).tolist():
        column_slice = slice(bounds[column], bounds[column + 1])
        acc[column] += values[column_slice] @ projections.take(
            rows[column_slice], axis=0
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[
        :, None
    ]
    return vectors
