"""Skew-tolerant pairwise comparison of the two sides of each group, using bounded-size tiles.

Each side of a group is hash-partitioned into blocks according to its total weight, and each pair of
blocks forms a tile that one task processes. A typical group fits in a single tile, while a skewed
group is spread across the cluster. Each tile reduces its comparisons to a few rows per member, so
the full set of pairs is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.functions.sql import aliased_columns
from starledger.operators.joins import lookup_join
from starledger.session import get_shuffle_partitions


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    block_weight: int,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles that cover each left-right pair in a group exactly once.

    Args:
        members: Rows with ``bucket`` (the group key), ``node``, ``weight``, ``is_left`` and
            ``is_right``. A member may be on both sides. This DataFrame is read twice.
        payloads: One row per ``node``, with the columns that ``compare_fn`` needs.
        compare_fn: Receives a tile's payloads sorted by ``node``, plus ``is_right`` and the flags
            ``on_left`` and ``on_right``, which mark each row's sides within this tile.
        schema: The output schema of ``compare_fn``.
        block_weight: The target total weight for each side of a tile.
    """
    block_count_exprs = {
        f"{side}_blocks": f"ceil(sum(IF(is_{side}, weight, 0)) / {block_weight})"
        for side in ("left", "right")
    }
    block_counts = (
        members.groupBy("bucket")
        .agg(*aliased_columns(**block_count_exprs))
        .where("left_blocks * right_blocks > 0")
    )
    block_assignments = lookup_join(members, block_counts, ["bucket"]).selectExpr(
        "bucket",
        "node",
        *block_count_exprs,
        "IF(is_left, pmod(xxhash64(node), left_blocks), -1) AS own_row",
        "IF(is_right, pmod(xxhash64(node), right_blocks), -1) AS own_column",
    )
    row_tiles_expr = (
        "transform(sequence(0L, right_blocks - 1), c -> struct(own_row AS r, c AS c))"
    )
    column_tiles_expr = (
        "transform(sequence(0L, left_blocks - 1), r -> struct(r AS r, own_column AS c))"
    )
    # Assign a group's tiles to tasks round-robin; hashing them would distribute them unevenly.
    tile_id_expr = "tile_row * right_blocks + tile_column"
    num_partitions = get_shuffle_partitions(members.sparkSession)
    tiled = (
        block_assignments.join(payloads, "node")
        .selectExpr(
            "*",
            f"inline(array_union({row_tiles_expr}, {column_tiles_expr})) AS (tile_row, tile_column)",
        )
        .where("tile_row >= 0 AND tile_column >= 0")
        .selectExpr(
            "bucket",
            f"{tile_id_expr} AS tile",
            f"int(pmod(hash(bucket) + {tile_id_expr}, {num_partitions})) AS task",
            *payloads.columns,
            "own_column >= 0 AS is_right",
            "own_row = tile_row AS on_left",
            "own_column = tile_column AS on_right",
        )
    )

    def compare_tile(rows: pa.Table) -> pa.Table:
        return compare_fn(rows.sort_by("node").combine_chunks().to_batches()[0])

    repartitioned = tiled.repartitionById(num_partitions, "task")
    return repartitioned.groupBy("task", "bucket", "tile").applyInArrow(
        compare_tile, schema
    )
