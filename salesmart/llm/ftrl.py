"""Sparse logistic regression with follow-the-regularised-leader updates.

The update is FTRL-Proximal, from McMahan et al., "Ad Click Prediction" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """`count` feature vectors as COO (row, feature, value) entries, unique and sorted by row."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.bincount(self.rows, weights[self.features] * self.values, self.count)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert a margin to a probability, using the tanh form to avoid overflow."""
    return 0.5 * (1 + np.tanh(margin / 2))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with learning rate `alpha`, smoothing `beta` and L1/L2 penalties.

    The optimiser state has two rows: each feature's adjusted gradient sum (z in the paper) and its
    sum of squared gradients (n). The weights are derived from this state.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss so far; exactly 0 where |z| <= l1."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update `state` in place, one example at a time."""
        offsets = np.searchsorted(examples.rows, np.arange(examples.count + 1))
        for start, end, label in zip(offsets[:-1], offsets[1:], labels, strict=True):
            features = examples.features[start:end]
            values = examples.values[start:end]
            z, n = active_state = state.take(features, axis=1)
            weights = self.weights(active_state)
            gradient = (sigmoid(weights @ values) - label) * values
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
            state[0, features] = z + gradient - sigma * weights
            state[1, features] = new_n
