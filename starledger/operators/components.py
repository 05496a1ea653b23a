"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in a component's size, regardless of its diameter. It uses only
aggregations and joins, so no node's adjacency list is collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions.sql import aliased_columns
from starledger.operators.joins import lookup_join
from starledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``root``, its component's minimum node.

    Self-loops are ignored.
    """
    directed_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
        if _is_star_forest(directed_edges):
            return directed_edges.union(
                directed_edges.selectExpr("root AS node", "root").distinct()
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*aliased_columns(lowest="min(root)"))
        .toDF("root", "lowest")
    )
    joined_df = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(*aliased_columns(lowest="min(root)"))
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
        .groupBy("node")
        .agg(*aliased_columns(unsettled="max(points) AND count(*) > 1"))
        .where("unsettled")
        .isEmpty()
    )
