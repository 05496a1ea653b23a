"""Shared helpers for vector operators: validation, matrix conversion and centre selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.llm.ragged import RaggedArray

# SQL predicate: ``embedding`` is non-null and contains only finite numbers.
IS_FINITE = "forall(embedding, x -> abs(double(x)) < double('inf')) IS TRUE"


def as_matrix(vector_array: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a matrix, zero-padding shorter ones to ``dim``."""
    vectors = RaggedArray.of_lists(vector_array)
    if len(vectors.values) == vectors.size * dim:
        return vectors.values.reshape(vectors.size, dim)
    matrix = np.zeros((vectors.size, dim), vectors.values.dtype)
    matrix[vectors.owners(), vectors.positions()] = vectors.values
    return matrix


def get_matrix_shape(nodes: DataFrame) -> tuple[int, int]:
    """Return the row count and the length of the longest ``vector``."""
    num_vectors, dim = nodes.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    return num_vectors, dim


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centre."""
    squared_norm_sums = (points * points).sum(axis=1)[:, None] + (
        centres * centres
    ).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ centres.T, 0)


def farthest_first(
    points: np.ndarray, max_centres: int, radius: float = 0.0
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal and return their indices and each point's cluster.

    Starts from the first point, then repeatedly adds the point farthest from the existing centres.
    Stops when every point is within ``radius`` of a centre or ``max_centres`` is reached.
    """
    centre_indices = []
    assignments = np.zeros(len(points), np.int64)
    min_distances = np.full(len(points), np.inf)
    while len(centre_indices) < max_centres and min_distances.max() > radius:
        centre_index = int(min_distances.argmax())
        distances = np.linalg.norm(points - points[centre_index], axis=1)
        assignments[distances < min_distances] = len(centre_indices)
        min_distances = np.minimum(min_distances, distances)
        centre_indices.append(centre_index)
    return centre_indices, assignments
