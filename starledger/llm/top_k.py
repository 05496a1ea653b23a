"""Exact top-k inner product search using cover trees distributed across Spark tasks.

The top level of the tree is a set of centres chosen from a sample. Queries and candidates are
assigned to the cell of their nearest centre. Each query first searches its own cell to get a lower
bound on its k-th score. It then searches only the cells that cannot be pruned using that bound and
their covering radius. Within each tile of queries and candidates, ``cover_tree`` runs a dual-tree
traversal of the lower levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from starledger.functions.sql import as_column, aliased_columns
from starledger.llm import vectors
from starledger.llm.cover_tree import NO_SCORE, ROUNDING_TOLERANCE, DualTreeSearch
from starledger.llm.sampling import sample_by_hash
from starledger.llm.tasks import map_in_blocks, cache_per_worker, iter_row_blocks
from starledger.llm.tiles import compare_in_tiles
from starledger.scratch import materialize, working_tables

# The top level has one cell per CELL_ROWS vectors, up to MAX_CELLS. Larger cells use more tiles.
CELL_ROWS = 2048
MAX_CELLS = 4096
SAMPLE_PER_CELL = 8
TILE_ROWS = 8192


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Replace each component ``x`` of ``embedding`` with the integer ``floor(scale * x)``.

    A vector with a null or non-finite component becomes null.
    """
    quantized_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return embeddings.withColumn(
        "embedding", expr(f"IF({vectors.IS_FINITE}, {quantized_expr}, NULL)")
    )


def top_k(
    embeddings: DataFrame,
    k: int,
    is_query: Column | str,
    is_candidate: Column | str = "true",
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query.

    The input needs a ``vec_id`` and an integer ``embedding``. The output columns are ``query_id``,
    ``rank``, ``vec_id`` and ``score``. Self-matches are excluded, ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates returns all of them. ``cell_rows`` and
    ``tile_rows`` only affect performance, not the result.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded, and
    scores are clamped to the range of a long. Duplicate ids are resolved by keeping the greatest
    vector. Other columns are used only to evaluate ``is_query`` and ``is_candidate``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    with working_tables(embeddings.sparkSession) as finalize:
        nodes = materialize(
            _select_queries_and_candidates(embeddings, is_query, is_candidate)
        )
        num_vectors, dim = vectors.get_matrix_shape(nodes)
        centres = _select_centres(
            nodes, num_vectors, dim, min(MAX_CELLS, num_vectors // cell_rows + 1)
        )
        assigned = materialize(_assign_cells(nodes, centres))
        candidates = assigned.where("is_candidate")

        def search_cells(routes: DataFrame, payloads: DataFrame) -> DataFrame:
            both_sides = routes.selectExpr(
                "bucket", "node", "true AS is_left"
            ).unionByName(candidates.selectExpr("bucket", "node", "false AS is_left"))
            members = both_sides.groupBy("bucket", "node").agg(
                *aliased_columns(
                    weight="1", is_left="max(is_left)", is_right="NOT min(is_left)"
                )
            )
            schema = "query_id long, vec_id long, score long"
            return compare_in_tiles(
                members,
                payloads,
                lambda tile: _search_tile(tile, dim, k),
                schema,
                tile_rows,
            )

        unbounded = nodes.select("node", "vector", lit(NO_SCORE).alias("floor"))
        own_cell_top_k = materialize(
            _select_top_k(search_cells(assigned.where("is_query"), unbounded), k)
        )
        lower_bounds = own_cell_top_k.where(f"rank = {k}").selectExpr(
            "query_id AS node", "score AS floor"
        )
        bounded = assigned.join(lower_bounds, "node", "left").fillna(
            {"floor": NO_SCORE}
        )
        routes = materialize(
            _route_queries(bounded.where("is_query"), candidates, centres)
        )
        other_cell_scores = search_cells(
            routes, bounded.select("node", "vector", "floor")
        )
        return finalize(
            _select_top_k(other_cell_scores.unionByName(own_cell_top_k.drop("rank")), k)
        )


def _select_queries_and_candidates(
    embeddings: DataFrame, is_query: Column | str, is_candidate: Column | str
) -> DataFrame:
    nodes = embeddings.select(
        col("vec_id").cast("bigint").alias("node"),
        col("embedding").cast("array<bigint>").alias("vector"),
        as_column(is_query).eqNullSafe(True).alias("is_query"),
        as_column(is_candidate).eqNullSafe(True).alias("is_candidate"),
    )
    return (
        nodes.where("node IS NOT NULL AND (is_query OR is_candidate)")
        .where("forall(vector, x -> x IS NOT NULL)")
        .groupBy("node")
        .agg(*aliased_columns(**{name: f"max({name})" for name in nodes.columns[1:]}))
    )


def _select_centres(
    nodes: DataFrame, num_vectors: int, dim: int, num_cells: int
) -> np.ndarray:
    if not num_vectors:
        return np.zeros((1, dim))
    sample = sample_by_hash(nodes, "node", num_cells * SAMPLE_PER_CELL).toArrow()
    points = vectors.as_matrix(sample["vector"].combine_chunks(), dim).astype(
        np.float64
    )
    return points[vectors.farthest_first(points, num_cells)[0]]


def _assign_cells(nodes: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's cell as ``bucket``, its ``distance`` to the centre, and its ``norm``."""
    get_centres = cache_per_worker(nodes.sparkSession, lambda: centres)

    def assign_block(vector_array: pa.Array) -> pa.Array:
        points = vectors.as_matrix(vector_array, get_centres().shape[1]).astype(
            np.float64
        )
        cell_ids = vectors.squared_distances(points, get_centres()).argmin(axis=1)
        distances = np.linalg.norm(points - get_centres()[cell_ids], axis=1)
        fields = {
            "bucket": cell_ids,
            "distance": distances,
            "norm": np.linalg.norm(points, axis=1),
        }
        return pa.record_batch(fields).to_struct_array()

    cell_col = map_in_blocks(
        assign_block,
        col("vector"),
        "struct<bucket: long, distance: double, norm: double>",
    )
    return nodes.withColumn("cell", cell_col).select(*nodes.columns, "cell.*")


def _route_queries(
    queries: DataFrame, candidates: DataFrame, centres: np.ndarray
) -> DataFrame:
    """Route each query to other cells where a candidate could reach its lower bound, ``floor``."""
    radii, max_norms = np.zeros((2, len(centres)))
    for cell_id, radius, norm in (
        candidates.groupBy("bucket").max("distance", "norm").collect()
    ):
        radii[cell_id], max_norms[cell_id] = radius, norm
    get_cell_stats = cache_per_worker(
        queries.sparkSession, lambda: (centres, radii, max_norms)
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, radii, max_norms = get_cell_stats()
        margins = ROUNDING_TOLERANCE * (np.linalg.norm(centres, axis=1) + radii)
        for block in iter_row_blocks(batches, "vector"):
            points = vectors.as_matrix(block["vector"], centres.shape[1]).astype(
                np.float64
            )
            norms = np.linalg.norm(points, axis=1, keepdims=True)
            upper_bounds = (
                np.minimum(points @ centres.T + norms * radii, norms * max_norms)
                + norms * margins
            )
            should_search = upper_bounds >= block["floor"].to_numpy()[:, None]
            should_search[np.arange(len(block)), block["bucket"].to_numpy()] = False
            row_indices, cell_ids = np.nonzero(should_search)
            yield pa.record_batch(
                {"bucket": cell_ids, "node": block["node"].take(row_indices)}
            )

    routing_input = queries.select("node", "vector", "bucket", "floor")
    return routing_input.mapInArrow(route_partition, "bucket long, node long")


def _search_tile(tile: pa.RecordBatch, dim: int, k: int) -> pa.Table:
    node_ids = tile["node"].to_numpy()
    lower_bounds = tile["floor"].to_numpy()
    search = DualTreeSearch(vectors.as_matrix(tile["vector"], dim), k, lower_bounds)
    queries = np.flatnonzero(tile["on_left"])
    candidates = np.flatnonzero(tile["on_right"])
    if len(queries) and len(candidates):
        search.run(queries, candidates)
    matches = np.nonzero(
        (search.scores > NO_SCORE) & (search.scores >= lower_bounds[:, None])
    )
    neighbour_ids = node_ids[search.partners[matches]]
    return pa.table(
        {
            "query_id": node_ids[matches[0]],
            "vec_id": neighbour_ids,
            "score": search.scores[matches],
        }
    )


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scores.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )
