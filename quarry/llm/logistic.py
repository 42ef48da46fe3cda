"""A small logistic regression on sparse rows, fitted on a bounded sample in the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Rows of (column, value) entries stored end to end; ``starts`` has one more entry than rows."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __post_init__(self):
        self.owner = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, self.values * weights[self.columns], minlength=len(self))

    def weighted_sum(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.owner], minlength=width)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit(rows: SparseRows, labels: np.ndarray, width: int, ridge: float, with_bias: bool = True,
        unchanged: SparseRows | None = None, unchanged_weight: float = 0.0,
        steps: int = 300, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the mean logistic loss plus ``ridge * |weights|^2 / 2``.

    ``unchanged`` holds differences between rows whose scores should agree; the mean square
    of their score changes is added to the loss, times ``unchanged_weight``. The steps follow
    the running mean gradient, scaled per weight by its running size.
    """
    weights, bias = np.zeros(width), 0.0
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(rows.dot(weights) + bias) - labels) / max(len(rows), 1)
        gradient = rows.weighted_sum(error, width) + ridge * weights
        if unchanged is not None and len(unchanged):
            change = unchanged.dot(weights)
            gradient += 2 * unchanged_weight / len(unchanged) * unchanged.weighted_sum(change, width)
        gradient = np.append(gradient, error.sum() if with_bias else 0.0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        move = mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        move *= rate * min(1.0, 2 * (1 - step / (steps + 1)))
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)
