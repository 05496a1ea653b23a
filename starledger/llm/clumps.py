"""Large, dense clusters of unit vectors whose members match without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of a centre always match,
and no vector beyond 1.5 times that angle from the centre can match either. Matches within a cluster
can therefore be counted directly, and only the surrounding vectors need comparing with its members.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Minimum number of sampled vectors needed to form a cluster. This bounds the number of clusters.
MIN_SAMPLED = 8

_ROUNDING_TOLERANCE = 1e-9


class DenseClusters(NamedTuple):
    """Unit ``centres``, with the minimum cosine similarity for a ``member`` and a ``neighbour``."""

    centres: np.ndarray
    member: float
    neighbour: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> DenseClusters:
        """Find dense clusters in ``sample``. The choice of centres never affects which pairs match."""
        adjacency = sample @ sample.T >= threshold
        cluster_sums = np.empty((0, sample.shape[1]))
        while (degrees := adjacency.sum(axis=1)).max() >= MIN_SAMPLED:
            members = np.flatnonzero(adjacency[degrees.argmax()])
            cluster_sums = np.vstack([cluster_sums, sample[members].sum(axis=0)])
            adjacency[members] = adjacency[:, members] = False
        angle = math.acos(threshold)
        centres = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        return cls(
            centres,
            math.cos(angle / 2) + _ROUNDING_TOLERANCE,
            math.cos(1.5 * angle) - _ROUNDING_TOLERANCE,
        )

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster containing each point, or -1 if there is none."""
        is_member = points @ self.centres.T >= self.member
        return np.pad(is_member, ((0, 0), (1, 0))).argmax(axis=1) - 1

    def visit(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row and cluster indices for each cluster where a point may have a match."""
        rows, cluster_ids = np.nonzero(points @ self.centres.T >= self.neighbour)
        return rows, cluster_ids
