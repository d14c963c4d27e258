"""Logistic regression on sparse rows, for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


class SparseRows:
    """Rows in compressed form: `index` and `value` hold row after row, `starts` where each begins."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]]):
        self.sizes = np.array([len(i) for i, _ in rows])
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), self.sizes)
        self.index = np.concatenate([i for i, _ in rows]).astype(np.int32) if rows else np.zeros(0, np.int32)
        self.value = np.concatenate([v for _, v in rows]).astype(np.float32) if rows else np.zeros(0, np.float32)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.index], len(self.sizes))

    def transposed_dot(self, errors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.index, self.value * errors[self.row], width)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, np.float64)))


def fit_logistic(
    rows: SparseRows, labels: np.ndarray, width: int, penalty: float = 1e-4, steps: int = 80, rate: float = 0.5
) -> tuple[np.ndarray, float]:
    """Weights and bias by full-batch Adagrad with an L2 penalty; both classes weigh the same."""
    labels = labels.astype(np.float64)
    positive = max(labels.sum(), 1)
    share = np.where(labels > 0, 0.5 / positive, 0.5 / max(len(labels) - positive, 1))
    weights, bias, squares, bias_squares = np.zeros(width), 0.0, np.full(width, 1e-12), 1e-12
    for _ in range(steps):
        errors = (sigmoid(rows.dot(weights) + bias) - labels) * share
        slope, bias_slope = rows.transposed_dot(errors, width) + penalty * weights, errors.sum()
        squares += slope**2
        bias_squares += bias_slope**2
        weights -= rate * slope / np.sqrt(squares)
        bias -= rate * bias_slope / np.sqrt(bias_squares)
    return weights, float(bias)


def fit_calibration(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling, by Newton's method)."""
    positive, n = labels.sum(), len(labels)
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (n - positive + 2))
    x = np.stack([scores, np.ones(n)], 1)
    fit = np.array([0.0, np.log((positive + 1) / (n - positive + 1))])
    loss = lambda f: np.logaddexp(0, x @ f).sum() - target @ (x @ f)
    for _ in range(steps):
        p = sigmoid(x @ fit)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - target))
        size = 1.0
        while size > 1e-4 and loss(fit - size * step) > loss(fit):
            size /= 2
        fit = fit - size * step
        if np.abs(step).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])
