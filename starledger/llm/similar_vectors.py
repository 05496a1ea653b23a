"""Cluster near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated into one node. Each node is assigned to one index cell and probes
nearby cells, nearest first. The probe radius (maximum detour) is calibrated to reach the target
recall both on the true neighbours of sampled vectors, found by a brute-force scan of all rows, and
on worst-case neighbours exactly at the threshold. Probing nodes are then compared with each cell's
members in tiles, where every cosine similarity is verified in double precision.

A large group of near duplicates would skew one cell. Its core becomes a dense cluster instead: an
extra cell whose members are known to be linked and are only compared with outside probing nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starledger.functions.sql import as_column, aliased_columns
from starledger.llm import vectors
from starledger.llm.classes import (
    find_component_roots,
    assign_node_ids,
    with_component_root,
)
from starledger.llm.clumps import DenseClusters
from starledger.llm.multi_index import MultiIndex
from starledger.llm.sampling import sample_by_hash
from starledger.llm.tasks import cache_per_worker, iter_row_blocks
from starledger.llm.tiles import compare_in_tiles
from starledger.operators.joins import lookup_join
from starledger.scratch import materialize, working_tables

# The grid has one cell per CELL_ROWS vectors, up to MAX_CODEWORDS squared cells. It is fitted on
# SAMPLE_PER_CODEWORD vectors per codeword, and recall is measured on RECALL_QUERIES of them.
CELL_ROWS = 256
MAX_CODEWORDS = 2048
SAMPLE_PER_CODEWORD = 32
RECALL_QUERIES = 1024
TILE_ROWS = 1024

_DETOUR_STEP = 1e-4

# Dense cluster ids start after the cell ids of the largest possible grid.
_FIRST_CLUSTER_ID = MAX_CODEWORDS**2

# Keep blocks small, since a distance is computed from each vector to every codeword.
_BLOCK_BYTES = 1 << 20


def similar_vector_classes(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: Column | str = "true",
    target_recall: float = 0.999,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they have the same ``within`` value and their ``embedding`` cosine
    similarity is at least ``threshold``. There are no false positives, and recall is about
    ``target_recall`` or higher. Each connected component is identified by its smallest ``vec_id``,
    which is marked as ``kept``.

    A row has no links if its id or ``within`` is null, or if its vector is null, empty, zero or has
    a null or non-finite element. Shorter vectors are zero-padded. Duplicate rows count as exact
    matches, and each gets an output row. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "The threshold and the target recall must be above 0 and at most 1."
        )
    df = embeddings.select("vec_id", "embedding", as_column(within).alias("scope"))
    is_valid = f"""vec_id IS NOT NULL AND scope IS NOT NULL
        AND {vectors.IS_FINITE} AND exists(embedding, x -> x <> 0)"""
    fingerprint = "struct(xxhash64(scope, embedding), xxhash64(1, embedding, scope))"
    df = df.selectExpr("*", f"IF({is_valid}, {fingerprint}, NULL) AS fingerprint")

    with working_tables(embeddings.sparkSession) as materialize_result:
        dedup_aggs = aliased_columns(
            vector="first(embedding)",
            scope="first(scope)",
            copies="count(*)",
            least="min(vec_id)",
        )
        nodes = assign_node_ids(
            df.where(is_valid).groupBy("fingerprint").agg(*dedup_aggs)
        )
        edges = materialize(
            _find_similarity_edges(
                nodes, threshold, target_recall, cell_rows, tile_rows
            )
        )
        degrees = edges.groupBy(col("a").alias("node")).agg(
            *aliased_columns(links="sum(links)")
        )
        nodes_with_degree = nodes.drop("vector", "scope").join(degrees, "node", "left")
        nodes_with_root = materialize(
            with_component_root(nodes_with_degree, edges.select("a", "b"))
        )
        component_ids = nodes_with_root.groupBy("root").agg(
            *aliased_columns(component_id="min(least)")
        )
        node_results = lookup_join(nodes_with_root, component_ids, ["root"]).selectExpr(
            "fingerprint", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
        row_results = lookup_join(
            df.select("vec_id", "fingerprint"), node_results, ["fingerprint"], "left"
        )
        return materialize_result(
            row_results.selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "coalesce(component_id = vec_id, true) AS kept",
            )
        )


def _find_similarity_edges(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return each node ``a``, its local root ``b`` and ``links`` count, per tile or cluster."""
    spark = nodes.sparkSession
    schema = "a long, b long, links long"
    num_nodes, dim = vectors.get_matrix_shape(nodes)
    if not num_nodes:
        return spark.createDataFrame([], schema)
    num_codewords = min(MAX_CODEWORDS, math.isqrt(num_nodes // cell_rows) + 1)
    scoped_nodes = nodes.selectExpr("fingerprint", "vector", "xxhash64(scope) AS scope")
    sample_size = max(RECALL_QUERIES, num_codewords * SAMPLE_PER_CODEWORD)
    sample = sample_by_hash(scoped_nodes, "fingerprint", sample_size).toArrow()
    points = _normalize_vectors(sample["vector"].combine_chunks(), dim)
    index = MultiIndex.fit(points, num_codewords)

    queries = points[:RECALL_QUERIES], sample["scope"].to_numpy()[:RECALL_QUERIES]
    max_detour = max(
        _calibrate_max_detour(scoped_nodes, index, queries, threshold, target_recall),
        np.quantile(
            _simulate_threshold_detours(index, queries[0], threshold), target_recall
        ),
    )
    clusters = DenseClusters.find(queries[0], threshold)
    probes = materialize(_build_cell_probes(nodes, index, clusters, max_detour))
    verified_edges = compare_in_tiles(
        probes,
        nodes.select("node", "vector", "copies"),
        lambda tile: _verify(tile, dim, threshold),
        schema,
        tile_rows,
    )
    return verified_edges.unionByName(_build_intra_cluster_edges(probes, nodes))


def _calibrate_max_detour(
    nodes: DataFrame,
    index: MultiIndex,
    queries: tuple[np.ndarray, np.ndarray],
    threshold: float,
    target_recall: float,
) -> float:
    """Return the smallest detour at which the queries reach ``target_recall`` vs. brute force."""
    get_state = cache_per_worker(nodes.sparkSession, lambda: (index, *queries))

    def compute_detour_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, query_points, query_scopes = get_state()
        for block in iter_row_blocks(batches, "vector", _BLOCK_BYTES):
            points = _normalize_vectors(block["vector"], index.width)
            cosines = query_points @ points.T
            is_candidate = (query_scopes[:, None] == block["scope"].to_numpy()) & (
                cosines < 1 - 1e-12
            )
            query_indices, neighbour_indices = np.nonzero(
                is_candidate & (cosines >= threshold)
            )
            detours = index.detours_to(
                query_points, query_indices, index.cells(points)[neighbour_indices]
            )
            bins, pair_counts = np.unique(
                np.ceil(detours / _DETOUR_STEP), return_counts=True
            )
            yield pa.record_batch({"step": bins, "pairs": pair_counts})

    histogram = (
        nodes.mapInArrow(compute_detour_histogram, "step double, pairs long")
        .groupBy("step")
        .sum("pairs")
    )
    bins, pair_counts = np.array(sorted(histogram.collect()) or [(0, 0)]).T
    return (
        bins[np.cumsum(pair_counts).searchsorted(target_recall * pair_counts.sum())]
        * _DETOUR_STEP
    )


def _simulate_threshold_detours(
    index: MultiIndex, points: np.ndarray, threshold: float
) -> np.ndarray:
    """Return detours to synthetic neighbours exactly at the threshold, in random directions."""
    orthogonal = np.random.default_rng(0).normal(size=points.shape)
    orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbours = threshold * points + math.sqrt(1 - threshold**2) * orthogonal
    return index.detours_to(points, np.arange(len(points)), index.cells(neighbours))


def _build_cell_probes(
    nodes: DataFrame, index: MultiIndex, clusters: DenseClusters, max_detour: float
) -> DataFrame:
    """Map each node to its own cell and higher-id probed cells, so each pair is compared once."""
    get_state = cache_per_worker(nodes.sparkSession, lambda: (index, clusters))

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, clusters = get_state()
        for block in iter_row_blocks(batches, "vector", _BLOCK_BYTES):
            points = _normalize_vectors(block["vector"], index.width)
            row_indices, cells, assigned_cells = _find_cells_to_probe(
                points, index, clusters, max_detour
            )
            probes = (
                block.drop_columns("vector")
                .take(row_indices)
                .append_column("cell", pa.array(cells))
            )
            yield probes.append_column(
                "is_resident", pa.array(cells == assigned_cells)
            ).filter(cells >= assigned_cells)

    schema = nodes.selectExpr(
        "node", "scope", "node AS cell", "node > 0 AS is_resident"
    ).schema
    return (
        nodes.select("node", "scope", "vector")
        .mapInArrow(generate_probes, schema)
        .selectExpr(
            "struct(scope, cell) AS bucket",
            "node",
            "1 AS weight",
            f"cell < {_FIRST_CLUSTER_ID} OR NOT is_resident AS is_left",
            "is_resident AS is_right",
        )
    )


def _find_cells_to_probe(
    points: np.ndarray, index: MultiIndex, clusters: DenseClusters, max_detour: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point's row index, the probed cell and the point's assigned cell per probe."""
    assigned_cells = _FIRST_CLUSTER_ID + clusters.homes(points)
    unclustered_indices = np.flatnonzero(assigned_cells < _FIRST_CLUSTER_ID)
    grid_rows, grid_cells = index.visit(points[unclustered_indices], max_detour)
    assigned_cells[unclustered_indices] = grid_cells[: len(unclustered_indices)]
    cluster_rows, cluster_ids = clusters.visit(points)
    row_indices = np.concatenate([unclustered_indices[grid_rows], cluster_rows])
    return (
        row_indices,
        np.concatenate([grid_cells, _FIRST_CLUSTER_ID + cluster_ids]),
        assigned_cells[row_indices],
    )


def _build_intra_cluster_edges(visits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each member of a dense cluster to all other members in the same scope."""
    members = visits.where("NOT is_left").join(nodes.select("node", "copies"), "node")
    totals = members.groupBy("bucket").agg(
        *aliased_columns(b="min(node)", everyone="sum(copies)")
    )
    members_with_totals = lookup_join(members, totals, ["bucket"])
    return members_with_totals.selectExpr(
        "node AS a", "b", "everyone - copies AS links"
    )


def _verify(tile: pa.RecordBatch, dim: int, threshold: float) -> pa.Table:
    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left = np.flatnonzero(tile["on_left"])
    right = np.flatnonzero(tile["on_right"])
    points = _rescale_vectors(tile["vector"], dim)
    norms = np.linalg.norm(points, axis=1)
    is_edge = (
        points[left] @ points[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    # Pairs of members of the same cell appear in both orders, so keep only one.
    is_edge &= ~np.asarray(tile["is_right"])[left, None] | (left[:, None] < right)
    src, dst = np.nonzero(is_edge)
    src, dst = left[src], right[dst]
    degrees = np.zeros(len(tile), np.int64)
    np.add.at(degrees, src, copy_counts[dst])
    np.add.at(degrees, dst, copy_counts[src])
    roots = node_ids[find_component_roots(len(tile), src, dst)]
    return pa.table({"a": node_ids, "b": roots, "links": degrees}).filter(degrees > 0)


def _rescale_vectors(list_array: pa.Array, dim: int) -> np.ndarray:
    """Scale each vector exactly by a power of two to avoid overflow or underflow when squaring."""
    points = vectors.as_matrix(list_array, dim).astype(np.float64)
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _normalize_vectors(list_array: pa.Array, dim: int) -> np.ndarray:
    points = _rescale_vectors(list_array, dim)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
