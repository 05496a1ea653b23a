"""Tests that approximate results stay within their stated error bounds."""

import math
import random
from collections import Counter

from starledger.operators import sketches
from starledger.queries import crawling_sql, estimates, estimates_sql
from starledger.scratch import materialize
from starledger.sources.folders import read_parquet
from tests.support import collect_rows, run_sql


def pair_with_exact_rows(approx_df, exact_sql, data_dir):
    """Pair approximate and exact rows by their first column, asserting that the keys match."""
    exact_by_key = {
        next(iter(row.values())): row
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    approx_by_key = {next(iter(row.values())): row for row in collect_rows(approx_df)}
    assert approx_by_key and approx_by_key.keys() == exact_by_key.keys()
    return [(row, exact_by_key[key]) for key, row in approx_by_key.items()]


def test_approx_reviewers_per_course(spark, data_dir):
    approx_df = estimates.approx_course_reviewers(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        approx_df, estimates_sql.COURSE_AUTHORS, data_dir
    ):
        assert row["records"] == exact["records"]
        assert abs(row["reviewers_estimate"] - exact["authors"]) <= max(
            2, 0.05 * exact["authors"]
        )


def test_approx_reviewers_per_window(spark, data_dir):
    approx_df = estimates.approx_window_reviewers(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        approx_df, estimates_sql.WINDOW_AUTHORS, data_dir
    ):
        assert row["records"] == exact["records"]
        assert abs(row["reviewers_estimate"] - exact["authors"]) <= max(
            3, 0.05 * exact["authors"]
        )


def test_arrival_delay_percentiles(spark, data_dir):
    approx_df = estimates.approx_arrival_delay(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        approx_df, estimates_sql.SORTED_DELAYS, data_dir
    ):
        delays = exact["delays"]
        assert (row["records"], row["max_delay_ms"]) == (len(delays), delays[-1])
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(delays)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(delays)) + 1, len(delays)
            )
            assert (
                delays[min_rank - 1] <= row[f"p{percentile}_ms"] <= delays[max_rank - 1]
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    approx_df = estimates.approx_seen_reviews(spark, data_dir)
    row_pairs = pair_with_exact_rows(approx_df, crawling_sql.CRAWLED_IDS, data_dir)
    assert all(
        row["times_crawled"] == exact["times_crawled"] for row, exact in row_pairs
    )
    assert all(row["maybe_seen"] for row, exact in row_pairs if exact["seen"])
    false_positive_flags = [
        row["maybe_seen"] for row, exact in row_pairs if not exact["seen"]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_smaller_than_raw_ids(spark, tmp_path):
    def measure_parquet_bytes(df, name):
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        return sum(path.stat().st_size for path in (tmp_path / name).glob("*.parquet"))

    ids_df = spark.range(200_000).selectExpr("3000000000 + 2 * id AS review_id")
    bloom_filter = sketches.build_bloom_filter(ids_df)
    assert measure_parquet_bytes(bloom_filter, "filter") < 0.75 * measure_parquet_bytes(
        ids_df, "ids"
    )
    unseen_df = sketches.with_maybe_seen(
        ids_df.selectExpr("review_id + 1 AS review_id"), bloom_filter
    )
    assert unseen_df.selectExpr("avg(int(maybe_seen))").first()[0] < 0.0125


def assert_heavy_hitters(heavy_hitters_df, exact_counts):
    total = sum(exact_counts.values())
    rows = {row["course_id"]: row for row in collect_rows(heavy_hitters_df)}
    assert {
        course for course, count in exact_counts.items() if count >= 0.01 * total
    } <= rows.keys()
    for course, row in rows.items():
        assert row["total_records"] == total
        assert exact_counts[course] >= 0.008 * total
        assert abs(row["records_estimate"] - exact_counts[course]) <= 0.002 * total


def test_approx_busiest_courses_finds_heavy_hitters(spark, data_dir):
    courses = run_sql(
        "SELECT course_id FROM reviews WHERE course_id IS NOT NULL", data_dir
    )
    exact_counts = Counter(courses["course_id"].to_pylist())
    assert_heavy_hitters(
        estimates.approx_busiest_courses(spark, data_dir), exact_counts
    )


def test_heavy_hitter_summary_stays_bounded_at_high_cardinality(spark):
    rng, exact_counts = random.Random(3), Counter()
    summary_df = read_parquet(spark, sketches.HEAVY_HITTER_SCHEMA)
    for batch in range(4):
        courses = [rng.randrange(100, 1300) for _ in range(9000)] + [1] * 100 + [2] * 79
        courses += [10 + batch] * 821
        exact_counts.update(courses)
        batch_df = spark.createDataFrame(
            [(course,) for course in courses], "course_id bigint"
        )
        summary_df = materialize(
            sketches.update_heavy_hitter_summary(summary_df, batch_df)
        )
        assert summary_df.count() <= sketches.HEAVY_HITTER_COUNTERS + 1
    assert_heavy_hitters(sketches.get_heavy_hitter_courses(summary_df), exact_counts)
