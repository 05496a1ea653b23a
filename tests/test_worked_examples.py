"""Tests for reports on small datasets with hand-computed expected results."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from starledger.operators.keyed import aggregate_stats_by_key
from starledger.operators.peers import find_burst_arrivals
from starledger.plans.maintained import DeletionFeed
from starledger.queries import crawling, records, statistics
from tests.support import (
    DAY,
    EPOCH,
    NOW,
    UTC,
    make_arrow_table,
    make_fetch,
    make_df,
    make_review_log,
    make_page,
    make_record,
    make_api_review,
    collect_sorted_values,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def make_crawl(crawl_id, course_id, started_at, reported_count, page_size=50):
    return dict(locals())


def test_unmatched_retractions(ask):
    ratings = ["-4.0", "4.0", "-4.0", "-4.0", "5.0", "-4", "-5.0"]
    rows = [
        make_record(record_id, rating, review_id=1)
        for record_id, rating in enumerate(ratings)
    ]
    unmatched_df = ask(records.unmatched_retractions, reviews=rows)
    assert collect_sorted_values(unmatched_df, "record_id") == [(0,), (3,), (5,)]


def test_held_reviews_per_day(ask):
    old_ts = datetime(2025, 1, 1, tzinfo=UTC)
    new_ts = datetime(2025, 4, 1, 13, tzinfo=UTC)
    rows = [
        make_record(1, created=old_ts),
        make_record(2, created=old_ts),
        make_record(3, review_id=1, created=old_ts),
    ]
    retained_df = ask(
        records.held_reviews_per_day, reviews=[*rows, make_record(4, created=new_ts)]
    )
    assert collect_sorted_values(retained_df, "*") == [
        (date(2025, 1, 1), 2, 0, 2),
        (date(2025, 4, 1), 1, 2, 1),
    ]


def test_recrawl_priorities(ask):
    window_midpoint = NOW - 45.25 * DAY
    rows = [
        make_record(record_id, course_id=course_id)
        for record_id, course_id in enumerate([1] * 6 + [2, 2, 3])
    ]
    crawls = [
        make_crawl(1, 1, window_midpoint, 6),
        make_crawl(2, 2, NOW, None),
        make_crawl(3, 3, NOW, 1),
    ]
    ranked_df = ask(crawling.recrawl_priorities, reviews=rows, crawls=crawls)
    expected = [(1, 1, 3.0), (2, 2, 2.0), (3, 3, 0.0)]
    assert (
        collect_sorted_values(ranked_df, "priority", "course_id", "expected_reviews")
        == expected
    )


def test_month_end_stats(ask):
    mid_march = datetime(2025, 3, 15, tzinfo=UTC)
    late_row = make_record(2, "2.0", created=mid_march, arrived_at=NOW - 45 * DAY)
    rows = [make_record(1, "5.0", created=mid_march), late_row]
    assert collect_sorted_values(
        ask(statistics.month_end_stats, reviews=rows), "*"
    ) == [
        (1, date(2025, 4, 1), 1, 5.0, 1, 5.0),
        (1, date(2025, 5, 1), 1, 5.0, 1, 5.0),
        (1, date(2025, 6, 1), 2, 3.5, 2, 3.5),
        (1, date(2025, 7, 1), 2, 3.5, 0, None),
    ]


def test_counts_dropped_window_updates_per_grace_period(ask):
    rows = [
        make_record(days, created=NOW - days * DAY, arrived_at=NOW)
        for days in (0, 10, 100)
    ]
    dropped_df = ask(records.late_window_losses, reviews=rows)
    assert collect_sorted_values(
        dropped_df, "grace_days", "partly_lost", "fully_lost", "updates_lost"
    ) == [
        (0, 1, 1, 10 + 91),
        (1, 1, 1, 9 + 91),
        (7, 1, 1, 3 + 91),
        (30, 1, 0, 70),
        (90, 1, 0, 10),
    ]


def test_course_title_history(ask):
    titles = ["Knots", "Knots", "Ropes", "Knots"]
    rows = [
        make_record(n, course_title=title, arrived_at=NOW + n * DAY)
        for n, title in enumerate(titles)
    ]
    history_df = ask(records.course_title_history, reviews=rows)
    assert collect_sorted_values(history_df.drop("course_id", "course_url"), "*") == [
        (1, "Knots", NOW, NOW + 2 * DAY, 2),
        (2, "Ropes", NOW + 2 * DAY, NOW + 3 * DAY, 1),
        (3, "Knots", NOW + 3 * DAY, None, 1),
    ]


def test_peer_count_includes_only_preceding_records_within_one_hour(spark):
    arrivals = [(1, 0), (2, 10), (2, 20), (3, 60), (4, 60), (5, 15), (6, 61), (2, 61)]
    rows = [
        make_record(n, review_id=r, arrived_at=NOW + m * MINUTE)
        for n, (r, m) in enumerate(arrivals)
    ]
    bursts_df = find_burst_arrivals(make_review_log(spark, rows))
    assert collect_sorted_values(bursts_df, "record_id", "peer_count") == [
        (4, 3),
        (6, 4),
        (7, 4),
    ]


def test_peer_count_matches_brute_force_with_out_of_order_timestamps(spark):
    rng = random.Random(3)
    arrivals = [
        (rng.randrange(150), n // 3 + rng.randrange(-70, 70)) for n in range(600)
    ]
    rows = [
        make_record(n, review_id=r, arrived_at=NOW + m * MINUTE)
        for n, (r, m) in enumerate(arrivals)
    ]
    expected_counts = [
        (
            n,
            len(
                {
                    peer_id
                    for peer_id, peer_minute in arrivals[:n]
                    if 0 <= minute - peer_minute <= 60
                }
                - {review_id}
            ),
        )
        for n, (review_id, minute) in enumerate(arrivals)
    ]
    bursts_df = find_burst_arrivals(make_review_log(spark, rows))
    assert collect_sorted_values(bursts_df, "record_id", "peer_count") == [
        row for row in expected_counts if row[1] >= 3
    ]


def test_deleted_reviews_are_retracted_once_and_only_after_a_complete_crawl(
    spark, tmp_path
):
    crawls = [
        make_crawl(1, 1, NOW, 1),
        make_crawl(2, 1, NOW + DAY, 2),
        make_crawl(3, 2, NOW, 1),
    ]
    crawls += [make_crawl(4, 3, NOW, 0)]
    fetches = [
        make_fetch(1, make_page([make_api_review(1)]), crawl_id=1),
        make_fetch(2, make_page([make_api_review(2)], count=2), crawl_id=2),
        make_fetch(3, make_page([make_api_review(9)], count=2), crawl_id=3),
    ]
    ratings = ["4.0", "-4.0", "4.0", "4.0", "3"]
    deleted_rows = [
        make_record(record_id, rating, review_id=2)
        for record_id, rating in enumerate(ratings, 2)
    ]
    other_rows = [
        make_record(1),
        make_record(7, arrived_at=NOW),
        make_record(8, course_id=2),
        make_record(9, course_id=3),
    ]
    reviews_df = make_review_log(spark, deleted_rows + other_rows)
    feed = DeletionFeed(spark, str(tmp_path))
    crawl_dfs = make_df(spark, "crawls", crawls), make_df(spark, "api_fetches", fetches)
    feed.update(*crawl_dfs, reviews_df)
    feed.update(*crawl_dfs, reviews_df)
    retractions = collect_sorted_values(feed.read(), "record_id", "rating", "crawl_id")
    assert retractions == [(4, "-4.0", 1), (5, "-4.0", 1), (6, "-3", 1), (9, "-5.0", 4)]

    new_feed = DeletionFeed(spark, f"{tmp_path}/_again")
    new_feed.update(*crawl_dfs, reviews_df.union(feed.read().drop("crawl_id")))
    assert new_feed.read().isEmpty()


def test_aggregate_stats_with_default_and_custom_key_and_time_columns(spark):
    old_ts = NOW - 200 * DAY
    rows = [
        make_record(1, "junk", created=old_ts),
        make_record(2, "4.0", created=EPOCH - DAY, modified=NOW),
    ]
    reviews_df = make_review_log(
        spark, [*rows, make_record(3, "2.0", author="Oke", modified=None)]
    )
    columns = ("feed", "group_key", "sum_rating", "last_event_time")
    assert collect_sorted_values(aggregate_stats_by_key(reviews_df, NOW), *columns) == [
        ("long-term-stats", "1", 6.0, NOW - DAY),
        ("recent-stats", "1", 2.0, NOW - DAY),
    ]
    author_stats_df = aggregate_stats_by_key(
        reviews_df, NOW, key=reviews_df.reviewer["name"], time=reviews_df.modified
    )
    assert collect_sorted_values(
        author_stats_df.where("feed = 'recent-stats'"), *columns[1:]
    ) == [
        ("Oke", 2.0, NOW),
        ("Vey", 4.0, NOW),
    ]
