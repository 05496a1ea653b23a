"""Tests that every ring detection path matches the all-pairs SQL and avoids pair explosion."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from starledger.operators.components import connected_components
from starledger.operators.rings import find_author_rings
from starledger.queries.learning_sql import AUTHOR_RINGS
from starledger.sources.tables import read_table
from tests.support import (
    DAY,
    NOW,
    make_arrow_table,
    assert_same,
    make_record,
    run_sql,
    collect_sorted_values,
)


def make_co_review_log(spark, n_authors, third_course_expr):
    """Build a log in which every author reviews courses 1, 2 and a third course on the same day."""
    return spark.range(n_authors).selectExpr(
        "id AS review_id",
        f"explode(array(1, 2, {third_course_expr})) AS course_id",
        "'5.0' AS rating",
        "timestamp_seconds(0) AS created",
        "struct(string(id) AS display_name) AS reviewer",
    )


@pytest.mark.parametrize("prolific_visits", [0, 6, 100])
def test_rings_match_all_pairs_sql(spark, tmp_path, prolific_visits):
    rng, rows = random.Random(5), []
    for author in range(150):
        course_days = [
            (rng.randrange(14), rng.randrange(5))
            for _ in range(rng.choice([2, 3, 4, 5, 9]))
        ]
        for account_idx in range(rng.choice([1, 1, 1, 1, 3])):
            for course, day in course_days:
                review_fields = {"course_id": course, "created": NOW - day * DAY}
                rows.append(
                    make_record(
                        len(rows),
                        author=f"Author {author}.{account_idx}",
                        **review_fields,
                    )
                )
    pq.write_table(make_arrow_table("reviews", rows), tmp_path / "reviews.parquet")
    expected = run_sql(AUTHOR_RINGS, tmp_path)
    assert len(set(expected["ring_id"].to_pylist())) > 3
    assert_same(
        find_author_rings(read_table(spark, tmp_path, "reviews"), prolific_visits),
        expected,
    )


def test_avoids_pair_explosion_for_prolific_authors(spark):
    """All authors share two (course, day) keys, and each shares a third with one other author."""
    group_size = 80_000
    rings_df = find_author_rings(
        make_co_review_log(spark, group_size, "10 + id div 2"), prolific_visits=0
    )
    assert collect_sorted_values(
        rings_df.groupBy("ring_size", "link_count").count(), "*"
    ) == [(2, 1, group_size)]


def test_avoids_pair_explosion_for_large_groups(spark):
    """One group forms a ring on three (course, day) keys; the other shares its third only in pairs."""
    group_size = 40_000
    reviews_df = make_co_review_log(
        spark, 2 * group_size, f"IF(id < {group_size}, 3, 10 + id div 2)"
    )
    ring_stats_df = (
        find_author_rings(reviews_df).groupBy("ring_size", "link_count").count()
    )
    assert collect_sorted_values(ring_stats_df, "*") == [
        (2, 1, group_size),
        (group_size, group_size - 1, group_size),
    ]


def test_avoids_pair_explosion_outside_most_reviewed_course(spark):
    """All authors share two (course, day) keys; pairs share a day on a third, more reviewed course."""
    group_size = 80_000
    created_col = expr(
        "timestamp_seconds(IF(course_id = 3, 1 + review_id div 2, 0) * 86400)"
    )
    unrelated_reviews_df = make_co_review_log(spark, 3 * group_size, 3).where(
        f"review_id >= {group_size} AND course_id = 3"
    )
    rings_df = find_author_rings(
        make_co_review_log(spark, group_size, 3)
        .withColumn("created", created_col)
        .union(unrelated_reviews_df)
    )
    assert collect_sorted_values(
        rings_df.groupBy("ring_size", "link_count").count(), "*"
    ) == [(2, 1, group_size)]


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(1).sample(range(600), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = sorted((node, min(chain)) for chain in chains for node in chain)
    assert collect_sorted_values(components_df, "node", "root") == expected
