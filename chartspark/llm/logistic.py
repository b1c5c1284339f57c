"""Calibrated multinomial logistic regression on sparse binary features."""

from dataclasses import dataclass
from itertools import product

import numpy as np

_EPOCHS = 25
_BATCH_SIZE = 128
_LEARNING_RATE = 0.5
_L2_PENALTY = 1e-4
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_OFFSETS = np.linspace(-3, 3, 13)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose ``weights`` have one row per feature and one column per class."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict class probabilities from distinct (row, feature) pairs sorted by row."""
        logits = np.tile(self.bias, (n_rows, 1))
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        logits[rows[row_starts]] += np.add.reduceat(
            self.weights.take(features, axis=0), row_starts
        )
        return _softmax(logits)


def fit_logistic(
    feature_matrix: np.ndarray, labels: np.ndarray, n_classes: int
) -> LogisticModel:
    """Fit a model to a bounded sample, given as a boolean matrix of examples by features.

    A random 20% of the examples is held out to choose a temperature and a class 0 offset by
    maximum likelihood, so that the probability of class 0 ("none of the others") is calibrated.
    """
    rng = np.random.default_rng(0)
    holdout_indices, train_indices = np.split(
        rng.permutation(len(labels)), [len(labels) // 5]
    )
    feature_matrix = np.column_stack([feature_matrix, np.ones(len(labels), bool)])
    one_hot = np.eye(n_classes, dtype=np.float32)
    weights = np.zeros((feature_matrix.shape[1], n_classes), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-4)
    for _ in range(_EPOCHS):
        for batch in np.array_split(
            rng.permutation(train_indices), len(train_indices) // _BATCH_SIZE + 1
        ):
            inputs = feature_matrix[batch].astype(np.float32)
            errors = _softmax(inputs @ weights) - one_hot[labels[batch]]
            gradient = inputs.T @ errors / len(batch) + _L2_PENALTY * weights
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)

    logits = feature_matrix[holdout_indices] @ weights

    def log_likelihood(params: tuple[float, float]) -> float:
        probs = _softmax(logits / params[0] + params[1] * one_hot[0])
        return np.log(
            probs[np.arange(len(holdout_indices)), labels[holdout_indices]] + 1e-12
        ).sum()

    temperature, offset = max(product(_TEMPERATURES, _OFFSETS), key=log_likelihood)
    weights /= temperature
    weights[-1, 0] += offset
    return LogisticModel(weights[:-1], weights[-1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
