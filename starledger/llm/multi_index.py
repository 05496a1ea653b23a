"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords, so two small
codebooks give a very fine grid. The squared distance from a vector to a cell is the sum over both
halves, which allows probing cells nearest first without enumerating the grid.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starledger.llm.vectors import farthest_first, squared_distances

LLOYD_ITERATIONS = 8

_BATCH_ROWS = 4096


class MultiIndex(NamedTuple):
    """The codebooks of the two halves. Cell ``i * len(second) + j`` pairs codewords i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, codebook_size: int) -> MultiIndex:
        """Train up to ``codebook_size`` codewords for each half using k-means."""
        return cls(
            *(
                _train_codebook(half, codebook_size)
                for half in np.array_split(points, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest cell."""
        first_dists, second_dists = self._detours(points)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def detours_to(
        self, points: np.ndarray, rows: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return the squared distances from ``points[rows]`` to ``cells``, minus the nearest cell's."""
        first_dists, second_dists = self._detours(points)
        return (
            first_dists[rows, cells // len(self.second)]
            + second_dists[rows, cells % len(self.second)]
        )

    def visit(
        self, points: np.ndarray, max_excess_distance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized multi-sequence traversal and return the row and cell of each probe.

        Both halves' codewords are sorted by distance. For each first-half codeword, the frontier
        tracks the nearest second-half codeword not yet paired with it, and the closest such cell is
        probed next. A point stops when that cell's squared distance exceeds its nearest cell's by
        more than ``max_excess_distance``.
        """
        first_dists, second_dists = self._detours(points)
        first_codes = first_dists.argsort(stable=True)
        second_codes = second_dists.argsort(stable=True)
        first_dists = np.take_along_axis(first_dists, first_codes, axis=1)
        second_dists = np.take_along_axis(second_dists, second_codes, axis=1)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        frontier = first_dists.copy()
        cursors = np.zeros(first_dists.shape, np.int32)
        rows = np.arange(len(points))
        probes = [(rows[:0], rows[:0])]
        while len(rows):
            i = frontier[rows, : len(probes)].argmin(axis=1)
            in_range = frontier[rows, i] <= max_excess_distance
            rows, i = rows[in_range], i[in_range]
            j = cursors[rows, i]
            probes.append(
                (rows, first_codes[rows, i] * len(self.second) + second_codes[rows, j])
            )
            cursors[rows, i] += 1
            frontier[rows, i] = first_dists[rows, i] + second_dists[rows, j + 1]
        probe_rows, probe_cells = map(np.concatenate, zip(*probes))
        return probe_rows, probe_cells

    def _detours(self, points: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to every codeword minus the minimum."""
        distances_by_half = map(
            squared_distances, np.array_split(points, 2, axis=1), self
        )
        return [
            distances - distances.min(axis=1, keepdims=True)
            for distances in distances_by_half
        ]


def _train_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Run Lloyd's algorithm with farthest-first seeding, so no dense cluster gets most codewords."""
    centroids = points[farthest_first(points[: 4 * size], size)[0]]
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    for _ in range(LLOYD_ITERATIONS):
        assignments = np.concatenate(
            [squared_distances(b, centroids).argmin(axis=1) for b in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
