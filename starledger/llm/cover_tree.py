"""Exact maximum inner product search by dual-tree traversal of cover trees.

Implements the dual-tree max-kernel search of Curtin and Ram (2014). For queries within ``r`` of a
centre ``q`` and vectors within ``s`` of a centre ``v``, inner products are bounded by ``q.v + r|v|
+ s|q| + rs``. A node pair is pruned when this bound is below the query node's lowest k-th score.
Leaves hold many points so that the remaining comparisons run as matrix multiplications.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from starledger.llm.vectors import farthest_first

# The radius shrinks by this factor at each level, unless that would require too many children.
BASE = 2.0
MAX_CHILDREN = 8
LEAF_SIZE = 256

# Scores that would overflow a long are clamped to this magnitude.
MAX_SCORE = 2**63 - 2
NO_SCORE = -MAX_SCORE - 1

# Relative margin that keeps bounds valid despite floating-point rounding.
ROUNDING_TOLERANCE = 1e-6


class CoverNode:
    """A cover tree node whose ``rows`` lie within ``radius`` of the first. Children are lazy."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> None:
        self._points, self._leaf_size = points, leaf_size
        self.rows = rows
        self.centre = points[rows[0]]
        self.norm = float(np.linalg.norm(self.centre))
        self.radius = float(np.linalg.norm(points[rows] - self.centre, axis=1).max())
        self.is_leaf = len(rows) <= leaf_size

    @cached_property
    def children(self) -> list[CoverNode]:
        """Well-separated child nodes that cover this node. The first shares its centre."""
        if self.radius == 0:
            child_rows = np.array_split(self.rows, 2)
        else:
            max_children = min(MAX_CHILDREN, len(self.rows) // self._leaf_size + 1)
            centres, assignments = farthest_first(
                self._points[self.rows], max_children, self.radius / BASE
            )
            assignments[centres] = -1
            child_rows = [
                np.append(self.rows[centre], self.rows[assignments == child])
                for child, centre in enumerate(centres)
            ]
        return [CoverNode(self._points, rows, self._leaf_size) for rows in child_rows]

    def best_case(self, other: CoverNode) -> float:
        """Return an upper bound on the inner products between the points of two nodes."""
        max_norm_product = (self.norm + self.radius) * (other.norm + other.radius)
        return (
            self.centre @ other.centre
            + max_norm_product * (1 + ROUNDING_TOLERANCE)
            - self.norm * other.norm
        )


class DualTreeSearch:
    """Top-``k`` inner product search over integer vectors sorted by id.

    Attributes:
        scores: Each vector's best scores so far in descending order, padded with ``NO_SCORE``.
        partners: The neighbour row for each score. Ties are broken by the lower row index.
        products: The number of inner products computed.
    """

    def __init__(self, vectors: np.ndarray, k: int, lower_bounds: np.ndarray) -> None:
        """``lower_bounds`` holds a known lower bound on each vector's ``k``-th best score."""
        self._points = vectors.astype(np.float64)
        self._vectors = vectors
        self._fits_double = (self._points**2).sum(axis=1).max() < 2.0**52
        self._floors = lower_bounds.copy()
        self.scores = np.full((len(vectors), k), NO_SCORE)
        self.partners = np.zeros((len(vectors), k), np.int64)
        self.products = 0

    def run(
        self, queries: np.ndarray, candidates: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        """Search the ``candidates`` rows for each row in ``queries``, excluding self-matches."""
        roots = (
            CoverNode(self._points, rows, leaf_size) for rows in (queries, candidates)
        )
        stack = [tuple(roots)]
        while stack:
            query_node, candidate_node = stack.pop()
            if (
                query_node.best_case(candidate_node)
                < self._floors[query_node.rows].min()
            ):
                continue
            if query_node.is_leaf and candidate_node.is_leaf:
                self._compare(query_node.rows, candidate_node.rows)
            elif candidate_node.is_leaf or (
                not query_node.is_leaf
                and BASE * query_node.radius > candidate_node.radius
            ):
                # Split the query tree one level ahead so each query node gets its own traversal order.
                stack += [(child, candidate_node) for child in query_node.children]
            else:
                # Visit the most promising child first to tighten the lower bounds early.
                stack += [
                    (query_node, child)
                    for child in sorted(
                        candidate_node.children, key=query_node.best_case
                    )
                ]

    def _inner_products(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        approx = self._points[queries] @ self._points[candidates].T
        if self._fits_double:
            return approx.astype(np.int64)
        exact = self._vectors[queries] @ self._vectors[candidates].T
        return np.where(
            np.abs(approx) < MAX_SCORE, exact, np.where(approx < 0, -1, 1) * MAX_SCORE
        )

    def _compare(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        scores = self._inner_products(queries, candidates)
        scores[queries[:, None] == candidates] = NO_SCORE
        self.products += scores.size
        meets_bound = scores >= self._floors[queries, None]
        row_mask = meets_bound.any(axis=1)
        column_mask = meets_bound.any(axis=0)
        queries = queries[row_mask]
        scores = scores[row_mask][:, column_mask]
        neighbours = np.broadcast_to(candidates[column_mask], scores.shape)
        neighbours = np.hstack([self.partners[queries], neighbours])
        scores = np.hstack([self.scores[queries], scores])
        top_k = np.lexsort((neighbours, -scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.partners[queries] = np.take_along_axis(neighbours, top_k, axis=1)
        self._floors[queries] = np.maximum(
            self._floors[queries], self.scores[queries, -1]
        )
