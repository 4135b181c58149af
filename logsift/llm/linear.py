"""A small linear classifier, fitted on a bounded sample that is already in memory."""

import numpy as np


def fit_linear(rows: np.ndarray, positive: np.ndarray, hinge: bool, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, the last of them the intercept, of a linear support vector machine or of a logistic regression.

    Minimises the mean squared hinge or logistic loss plus an L2 penalty by
    accelerated gradient descent; both classes weigh the same in the mean.
    """
    x = np.hstack([rows, np.ones((len(rows), 1), dtype=rows.dtype)])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    step = 1.0 / (2.0 * float(np.einsum("ij,ij->i", x, x).max()) + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for i in range(steps):
        margin = y * (x @ ahead.astype(x.dtype))
        slope = -2.0 * np.maximum(0.0, 1.0 - margin) if hinge else -1.0 / (1.0 + np.exp(np.clip(margin, -30, 30)))
        moved = ahead - step * (x.T @ (slope * y * share).astype(x.dtype) + penalty * ahead)
        ahead = moved + i / (i + 3.0) * (moved - weights)
        weights = moved
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))
