"""Sparse feature matrices and the optimiser shared by the lightweight classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from forcelake.llm.tasks import lengths_to_offsets, offsets_to_segment_ids


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` in double precision. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def summed(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
    ) -> CsrMatrix:
        """Build a matrix from unsorted coordinate (COO) entries, summing duplicates."""
        coords, inverse = np.unique(
            (rows.astype(np.int64) << 32) | columns.astype(np.int64),
            return_inverse=True,
        )
        offsets = np.searchsorted(coords >> 32, np.arange(n_rows + 1))
        return cls(
            coords & 0xFFFFFFFF, np.bincount(inverse, values, len(coords)), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def with_values(self, values: np.ndarray) -> CsrMatrix:
        return CsrMatrix(self.columns, values, self.offsets)

    def take(self, rows: np.ndarray) -> CsrMatrix:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        offsets = lengths_to_offsets(lengths)
        indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], lengths
        )
        return CsrMatrix(
            self.columns[indices].astype(np.intp), self.values[indices], offsets
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(self.columns) * self.values, self.offsets)

    def transposed_dot(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * row_weights[offsets_to_segment_ids(self.offsets)],
            n_columns,
        )


def minimise(
    start: np.ndarray,
    gradient: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_examples: int,
    steps: int,
    rate: float,
    batch_size: int = 64,
) -> np.ndarray:
    """Minimise a loss using Adam with linear learning rate decay, sampling mini-batches with a fixed seed.

    ``gradient(parameters, example_indices)`` must return the gradient of the mean loss over those examples.
    """
    rng = np.random.default_rng(0)
    parameters = start.copy()
    first_moment = np.zeros_like(start)
    second_moment = np.zeros_like(start)
    for step in range(1, steps + 1):
        grad = gradient(parameters, rng.integers(n_examples, size=batch_size))
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad * grad - second_moment)
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return parameters
