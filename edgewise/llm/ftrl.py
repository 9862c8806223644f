"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from edgewise.llm.text import offsets_to_row_indices


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``k`` is the slice ``offsets[k]:offsets[k + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def part(self, start: int, end: int) -> "SparseRows":
        offsets = self.offsets[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.columns[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights`` (classes, columns), returning an array of shape (rows, classes)."""
        products = np.zeros((len(self.offsets) - 1, len(weights)))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        for k, class_weights in enumerate(weights):
            products[nonempty_rows, k] = np.add.reduceat(
                self.values * class_weights.take(self.columns),
                self.offsets[nonempty_rows],
            )
        return products


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL hyperparameters and updates. The state is two (classes, columns) arrays: adjusted and squared gradient sums."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    batch_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights, which are exactly zero where the adjusted gradient sum is within the L1 penalty."""
        grad_sums, sq_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, rows: SparseRows, labels: np.ndarray
    ) -> np.ndarray:
        """Train for one epoch over the rows, in order, and return the new state."""
        state = state.copy()
        for start in range(0, len(labels), self.batch_rows):
            batch = rows.part(start, start + self.batch_rows)
            batch_labels = labels[start : start + self.batch_rows]
            active_columns, local_indices = np.unique(
                batch.columns, return_inverse=True
            )
            grad_sums, sq_grad_sums = state[:, :, active_columns]
            weights = self.weights(state[:, :, active_columns])
            errors = softmax(batch._replace(columns=local_indices).times(weights))
            errors[np.arange(len(batch_labels)), batch_labels] -= 1
            entry_grads = errors[offsets_to_row_indices(batch.offsets)].T * batch.values
            gradient = np.array(
                [
                    np.bincount(local_indices, class_grads, len(active_columns))
                    for class_grads in entry_grads
                ]
            )
            sigma = (
                np.sqrt(sq_grad_sums + gradient**2) - np.sqrt(sq_grad_sums)
            ) / self.rate
            state[:, :, active_columns] = (
                grad_sums + gradient - sigma * weights,
                sq_grad_sums + gradient**2,
            )
        return state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out rows, or 1 if there are none.

    Labels are smoothed with a pseudocount of one error, so an error-free sample does not drive the temperature to zero.
    """
    if len(labels) == 0:
        return 1.0
    label_smoothing = 1 / (len(labels) + 2)
    target = (
        (1 - label_smoothing) * logits[np.arange(len(labels)), labels]
        + label_smoothing * logits.mean(axis=1)
    ).sum()
    low, high = 1e-2, 1e2
    # The loss is convex in 1 / temperature, and its gradient is zero where the expected logit equals the target logit.
    while high / low > 1 + 1e-6:
        mid = np.sqrt(low * high)
        low, high = (
            (mid, high)
            if (softmax(logits / mid) * logits).sum() > target
            else (low, mid)
        )
    return float(high)
