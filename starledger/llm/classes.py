"""Connected-component helpers for grouping near duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from starledger.operators.components import connected_components
from starledger.operators.joins import lookup_join
from starledger.scratch import materialize


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row, materializing so ids are stable across retries."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def with_component_root(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the minimum ``node`` in each connected component of the edges ``(a, b)``."""
    joined = lookup_join(nodes, connected_components(edges), ["node"], "left")
    return joined.withColumn("root", coalesce("root", "node"))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's connected component, computed within one task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        crosses_components = roots[src] != roots[dst]
        src = roots[src[crosses_components]]
        dst = roots[dst[crosses_components]]
    return roots
