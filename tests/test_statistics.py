"""Tests for review statistics, windowing and invariants, using hand-computed examples."""

import pytest

from starledger.functions.clock import HoppingWindows
from starledger.functions.ratings import RATINGS_BY_STAR_COLUMN
from starledger.operators import changelogs, stats, timing, windows
from starledger.operators.dedup import last_per_key
from starledger.schemas import REVIEW_LOG_SCHEMA
from starledger.sources.tables import read_table, stream_files
from starledger.streaming.job import await_queries
from tests.awkward import HALF_STAR_RATINGS, MALFORMED_RATINGS
from tests.support import (
    DAY,
    EPOCH,
    MICROSECOND,
    MILLISECOND,
    NOW,
    assert_same,
    make_review_log,
    make_record,
    collect_rows,
    collect_sorted_values,
)

MIDNIGHT = NOW.replace(hour=0)


@pytest.mark.parametrize(
    ("ratings", "count", "total", "average", "stars"),
    [
        (HALF_STAR_RATINGS, 10, 27.5, 2.75, [1, 2, 2, 2, 2, 1]),
        (["5.0", "4.5", "0.5", "-5.0"], 2, 5.0, 2.5, [0, 1, 0, 0, 0, 1]),
        (["4", "0.0", "4.25", *MALFORMED_RATINGS], 3, 8.25, 2.75, [0] * 6),
        (["3.0", "-3.0"], 0, 0.0, None, [0] * 6),
        (["-2.5"], -1, -2.5, 2.5, [0, 0, 0, -1, 0, 0]),
    ],
)
def test_lifetime_stats_from_rating_strings(
    spark, ratings, count, total, average, stars
):
    [row] = collect_rows(
        stats.compute_lifetime_stats(
            make_review_log(spark, [make_record(*r) for r in enumerate(ratings)])
        )
    )
    assert (row["count_reviews"], row["sum_rating"]) == (count, total)
    assert row["average_rating"] == average
    assert [row[name] for name in RATINGS_BY_STAR_COLUMN] == stars


def test_lifetime_stats_use_last_arrived_title_and_max_review_time(spark):
    rows = [
        make_record(1, created=NOW, course_title="First"),
        make_record(2, "-5.0", created=NOW),
        make_record(3, created=NOW - 9 * DAY, course_title="Last"),
        make_record(4, course_id=2, created=EPOCH - DAY),
        make_record(5, course_id=2, created=EPOCH - DAY, course_title=None),
    ]
    result_df = stats.compute_lifetime_stats(make_review_log(spark, rows))
    assert collect_sorted_values(
        result_df, "course_id", "course_title", "last_review_time"
    ) == [
        (1, "Last", NOW),
        (2, None, EPOCH),
    ]


def test_freshness_window_and_retention_bounds(spark):
    timestamps = [
        NOW - 91 * DAY - MICROSECOND,
        NOW - 91 * DAY,
        MIDNIGHT - 90 * DAY,
        NOW - 90 * DAY,
        MIDNIGHT + DAY - MICROSECOND,
        MIDNIGHT + DAY,
    ]
    reviews_df = make_review_log(
        spark,
        [make_record(record_id, created=ts) for record_id, ts in enumerate(timestamps)],
    )
    fresh_df = windows.filter_fresh_reviews(reviews_df, NOW)
    assert collect_sorted_values(
        fresh_df, "record_id", "in_current_window", "unexpired"
    ) == [
        (1, False, False),
        (2, True, False),
        (3, True, True),
        (4, True, True),
        (5, False, True),
    ]


def test_current_window_at_midnight_boundary():
    assert HoppingWindows().current(MIDNIGHT) == (MIDNIGHT - 90 * DAY, MIDNIGHT + DAY)


@pytest.mark.parametrize(("size", "step"), [(7, 7), (10, 4), (1, 1)])
def test_hopping_stats_support_custom_size_and_step(spark, size, step):
    days = [-12, -1, 0, 3, 4, 4, 25]
    reviews_df = make_review_log(
        spark, [make_record(n, created=EPOCH + day * DAY) for n, day in enumerate(days)]
    )
    counts_by_window = {
        EPOCH + start * DAY: sum(start <= day < start + size for day in days)
        for start in range(-30 * step, 30, step)
    }
    hopping_df = windows.compute_hopping_stats(reviews_df, HoppingWindows(size, step))
    expected = sorted(
        (start, count) for start, count in counts_by_window.items() if count
    )
    assert (
        collect_sorted_values(hopping_df, "window_start", "count_reviews") == expected
    )


def test_hopping_stats_count_duplicates_keep_null_titles_and_drop_other_nulls(spark):
    null_title_row = make_record(2, created=EPOCH - MICROSECOND, course_title=None)
    invalid_rows = [
        make_record(3, **{name: None}) for name in ("review_id", "course_id", "created")
    ]
    invalid_rows.append(make_record(4, rating=None))
    reviews_df = make_review_log(
        spark,
        [
            make_record(1, "-5.0", created=EPOCH),
            null_title_row,
            null_title_row,
            *invalid_rows,
        ],
    )
    hopping_df = windows.compute_hopping_stats(reviews_df, HoppingWindows(2, 1))
    assert collect_sorted_values(
        hopping_df, "window_start", "count_reviews", "course_title"
    ) == [
        (EPOCH - 2 * DAY, 2, None),
        (EPOCH - DAY, 1, None),
        (EPOCH, -1, "Knots"),
    ]
    assert windows.compute_hopping_stats(make_review_log(spark, [])).isEmpty()


@pytest.mark.parametrize("shape", [HoppingWindows(), HoppingWindows(60, 7)])
def test_recent_stats_match_current_hopping_window(spark, awkward_dir, shape):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    expected = collect_rows(
        windows.filter_current_window(
            windows.compute_hopping_stats(reviews_df, shape), NOW, shape
        )
    )
    assert expected
    assert_same(windows.compute_recent_stats(reviews_df, NOW, shape), expected)


def test_latest_changelog_rows_match_lifetime_stats(spark, awkward_dir):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    latest_df = last_per_key(
        changelogs.build_lifetime_changelog(reviews_df), ["course_id"], "record_id"
    )
    assert_same(latest_df.drop("record_id"), stats.compute_lifetime_stats(reviews_df))


def test_event_time_falls_back_within_source_partition(spark):
    timestamps = [
        None,
        EPOCH + 5000 * MILLISECOND,
        EPOCH - MILLISECOND,
        EPOCH + 7000 * MILLISECOND,
    ]
    rows = [
        make_record(record_id, created=ts) for record_id, ts in enumerate(timestamps)
    ]
    rows.append(make_record(4, created=None, source_partition=1))
    result_df = timing.with_event_time(make_review_log(spark, rows), NOW)
    assert collect_sorted_values(result_df, "record_id", "event_time", "origin") == [
        (0, NOW, "clock"),
        (1, timestamps[1], "created"),
        (2, timestamps[1], "previous"),
        (3, timestamps[3], "created"),
        (4, NOW, "clock"),
    ]


def test_streaming_event_time_falls_back_to_clock_time(spark, tmp_path, job):
    rows = [make_record(1, modified=NOW - 3 * DAY), make_record(2, modified=None)]
    make_review_log(spark, rows).write.json(f"{tmp_path}/log")
    stream_df = stream_files(spark, f"{tmp_path}/log", REVIEW_LOG_SCHEMA, "json")
    await_queries(
        job.append(
            "timing",
            timing.with_event_time(stream_df, NOW, "modified"),
            f"{tmp_path}/timed",
        )
    )
    actual = collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/timed"), "event_time", "origin"
    )
    assert actual == [(NOW - 3 * DAY, "modified"), (NOW, "clock")]
