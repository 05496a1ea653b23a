"""Test the inverted multi-index and vector similarity clustering against brute force."""

import math

import numpy as np

from starledger.llm import queries, similar_vectors
from starledger.llm.multi_index import MultiIndex
from starledger.llm.similar_vectors import similar_vector_classes
from tests.llm.corpus import find_connected_components, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_traversal_visits_exactly_the_cells_within_margin_in_distance_order():
    points = np.random.default_rng(0).normal(size=(300, 7))
    index = MultiIndex.fit(points, 9)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    rows, cells = index.visit(points, 3.0)
    for row, point in enumerate(points):
        distances = ((centroids - point) ** 2).sum(axis=1)
        expected_cells = np.argsort(distances)[
            : (distances <= distances.min() + 3.0).sum()
        ]
        assert cells[rows == row].tolist() == expected_cells.tolist()


def test_recall_with_near_threshold_pairs_and_skewed_clusters(spark):
    rng = np.random.default_rng(1)
    cluster_ids = np.concatenate([np.zeros(400, int), rng.integers(1, 300, 800)])
    vectors = (
        rng.normal(size=(300, 32))[cluster_ids] + rng.normal(size=(1200, 32)) * 0.13
    )
    vectors[:100] = vectors[0]
    labels = np.where(rng.random(1200) < 0.9, cluster_ids % 2, 2)
    df = spark.createDataFrame(
        zip(range(1200), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    result = similar_vector_classes(df, 0.98, "label", cell_rows=16, tile_rows=100)
    actual = result.toArrow().sort_by("vec_id")

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1200, dtype=bool)
    )
    n_links = actual["n_links"].to_numpy()
    assert (n_links <= adjacency.sum(axis=1)).all()
    for group in (slice(400), slice(400, None)):
        assert n_links[group].sum() >= 0.99 * adjacency[group].sum() > 500
    component_ids = find_connected_components(range(1200), lambda a, b: adjacency[a, b])
    assert (
        np.mean(actual["component_id"].to_numpy() == list(component_ids.values()))
        > 0.99
    )


def test_overlapping_clusters_have_no_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(2)
    angles = rng.choice([0.0, 0.19, 0.38, 0.7], 600) + rng.normal(size=600) * 0.04
    vectors = np.column_stack(
        [np.cos(angles), np.sin(angles), rng.normal(size=(600, 2)) * 0.04]
    )
    vectors[:30] = vectors[0]
    labels = rng.integers(0, 2, 600)
    df = spark.createDataFrame(
        zip(range(600), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    result = similar_vector_classes(df, 0.98, "label", cell_rows=1000, tile_rows=100)
    actual = result.toArrow().sort_by("vec_id")

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    assert actual["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    component_ids = find_connected_components(range(600), lambda a, b: adjacency[a, b])
    assert actual["component_id"].to_pylist() == list(component_ids.values())


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("No tile was needed.")

    monkeypatch.setattr(similar_vectors, "_verify", fail_if_called)
    embedding_expr = (
        "transform(sequence(1, 8), n -> n + hash(id, n) / 1e12) AS embedding"
    )
    result = similar_vector_classes(
        spark.range(50_000).selectExpr("id AS vec_id", embedding_expr)
    )
    assert result.groupBy("n_links", "component_id").count().collect() == [
        (49_999, 0, 50_000)
    ]


def test_edge_case_rows(spark):
    linked = [
        (1, [3.0, 0.0], 0),
        (2, [1e-200], 0),
        (3, [1e200, 1e198], 0),
        (3, [1e200, 1e198], 0),
    ]
    isolated = [
        (4, [3.0, 0.0], 1),
        (5, [3.0, 0.0], None),
        (6, [3.0, 0.0], None),
        (7, [0.0, 0.0], 0),
    ]
    isolated += [(8, [0.0, 0.0], 0), (9, None, 0), (10, [], 0), (11, [3.0, None], 0)]
    isolated += [
        (12, [math.inf, 0.0], 0),
        (13, [math.nan, 0.0], 0),
        (None, [3.0, 0.0], 0),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(linked + isolated, VECTORS_SCHEMA)
    )
    expected = [(n, 3, 1, n == 1) for n, _, _ in linked] + [
        (n, 0, n, True) for n, _, _ in isolated
    ]
    actual = map(tuple, similar_vector_classes(df, within="label").collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert (
        similar_vector_classes(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_keeps_dissimilar_vectors(spark, samples):
    sample_dir = str(samples / "sf0.001")
    rows = queries.near_duplicate_embeddings(spark, sample_dir).collect()
    assert len(rows) == queries.read(spark, sample_dir, "embeddings").count()
    assert all(row.kept and row.n_links == 0 for row in rows)
