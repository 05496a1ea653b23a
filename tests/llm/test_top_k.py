"""Test cover-tree top-k inner product search against brute force."""

import math

import duckdb
import numpy as np
import pytest

from starledger.llm import queries, queries_sql
from starledger.llm.cover_tree import MAX_SCORE, NO_SCORE, DualTreeSearch
from starledger.llm.top_k import quantize, top_k
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same


def generate_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-200, 200, (12, 5))
    return centroids[rng.integers(0, 12, count)] + rng.integers(-4, 5, (count, 5))


def brute_force_top_k(vectors, query_rows, k):
    results = []
    for query in query_rows:
        scores = vectors @ vectors[query]
        ranked_rows = [
            row for row in np.argsort(-scores, stable=True)[: k + 1] if row != query
        ]
        results += [
            (query, rank, row, scores[row])
            for rank, row in enumerate(ranked_rows[:k], 1)
        ]
    return results


@pytest.mark.parametrize("scale", [1, 2_000_001])
def test_dual_tree_search_prunes_most_pairs_and_matches_brute_force(scale):
    vectors = generate_clustered_vectors(3000, 1) * scale
    query_rows = np.arange(0, 3000, 10)
    search = DualTreeSearch(vectors, 3, np.full(len(vectors), NO_SCORE))
    search.run(query_rows, np.arange(len(vectors)), leaf_size=16)
    query_ranks = [(query, rank) for query in query_rows for rank in range(3)]
    actual = [
        (q, r + 1, search.partners[q, r], search.scores[q, r]) for q, r in query_ranks
    ]
    assert actual == brute_force_top_k(vectors, query_rows, 3)
    assert search.products < 0.2 * len(query_rows) * len(vectors)


def test_skewed_input_with_many_cells_matches_brute_force(spark):
    vectors = generate_clustered_vectors(1200, 2)
    vectors[::3], vectors[7] = vectors[1], 0
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )
    result = top_k(
        add_conflicting_columns(df), 4, "vec_id % 7 = 0", cell_rows=60, tile_rows=300
    )
    assert sorted(result.collect()) == brute_force_top_k(vectors, range(0, 1200, 7), 4)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, None),
        (4, [None, 1.0]),
    ]
    rows += [
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(8, [2.0**45, 1 / 256])]
    quantized_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    result = top_k(quantized_df, 5, "vec_id % 3 = 0")
    expected = [(7, MAX_SCORE), (8, 2**61 - 1), (1, 256 * 128), (2, 0)]
    assert sorted(result.collect()) == [
        (0, rank, *match) for rank, match in enumerate(expected, 1)
    ]


def test_supports_disjoint_query_and_candidate_sets(spark):
    rows = [(n, [n, 1]) for n in range(-4, 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    result = top_k(df, 1, "abs(vec_id) > 2", "abs(vec_id) <= 2", cell_rows=1)
    assert sorted(result.collect()) == [
        (-4, 1, -2, 9),
        (-3, 1, -2, 7),
        (3, 1, 2, 7),
        (4, 1, 2, 9),
    ]


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], "vec_id long, embedding array<long>")
    assert top_k(empty_df, 5, "true").collect() == []


def test_query_matches_sql(spark, samples):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{samples}/sf0.1/embeddings.parquet'"
    )
    result = queries.best_inner_products(spark, str(samples / "sf0.1")).toArrow()
    assert_same(
        result, connection.sql(queries_sql.BEST_INNER_PRODUCTS).to_arrow_table()
    )
