"""Embedding utilities: validation, matrix conversion, normalization and k-means codebooks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
)

from forcelake.llm.tasks import flatten_list_array

_ROW_BATCH_SIZE = 1024


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # Spark sorts NaN above infinity, so checking the maximum catches both.
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & (size(array_compact(vector)) == size(vector))
    )
    return coalesce(is_finite & ((min_value != 0) | (max_value != 0)), lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors as rows of doubles, truncated or zero-padded to ``dim`` (default: the longest vector's length)."""
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    max_length = int(lengths.max(initial=0))
    matrix = np.zeros((len(lengths), max(max_length, dim or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, : dim or max_length]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows, leaving zero rows unchanged. Prescaling by a power of two avoids overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.25)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances minus the point's squared norm, which doesn't affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator, iterations: int = 10
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(iterations):
        assignments = find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_clusters)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
