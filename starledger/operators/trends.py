"""Reports on course rankings and rating trends over time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from starledger.functions.clock import (
    RECENT_WINDOWS,
    HoppingWindows,
    add_duration,
    utc_month,
    in_time_range,
)
from starledger.functions.sql import aliased_columns
from starledger.operators import stats


def count_and_average_aggs(prefix: str, condition: str = "true") -> dict[str, str]:
    """Build signed count and average aggregates over the partial stats matching ``condition``."""
    count = f"sum(IF({condition}, count_reviews, 0))"
    average = f"try_divide(sum(IF({condition}, sum_rating, 0)), {count})"
    return {f"{prefix}_count": count, f"{prefix}_average": average}


def compare_recent_to_lifetime(
    log: DataFrame, now: datetime, windows: HoppingWindows = RECENT_WINDOWS
) -> DataFrame:
    """Compare each course's current-window rating with its previous-period and lifetime ratings."""
    start, end = windows.current(now)
    in_previous_period = in_time_range("last_review_time", start - windows.size, start)
    aggs = aliased_columns(
        **count_and_average_aggs("lifetime"),
        **count_and_average_aggs(
            "recent", in_time_range("last_review_time", start, end)
        ),
        **count_and_average_aggs("previous", in_previous_period),
    )
    return (
        stats.to_partial_stats(log)
        .groupBy("course_id")
        .agg(*aggs)
        .selectExpr(
            "*",
            "recent_average - lifetime_average AS gap_to_lifetime",
            "recent_average - previous_average AS gap_to_previous",
        )
    )


def top_courses(
    feed_stats: DataFrame, top_n: int = 20, min_reviews: int = 10
) -> DataFrame:
    """Return each feed's ``top_n`` highest-rated courses with at least ``min_reviews`` reviews.

    Spark applies the rank limit within each task, so only each task's top rows are shuffled.
    """
    window_spec = (
        "PARTITION BY feed ORDER BY average_rating DESC, count_reviews DESC, course_id"
    )
    return (
        feed_stats.where(f"count_reviews >= {min_reviews}")
        .selectExpr(
            "feed",
            f"row_number() OVER ({window_spec}) AS place",
            "course_id",
            "course_title",
            "average_rating",
            "count_reviews",
            "sum_rating",
        )
        .where(f"place <= {top_n}")
    )


def compute_month_end_stats(
    log: DataFrame,
    first_cutoff: date,
    last_cutoff: date,
    windows: HoppingWindows = RECENT_WINDOWS,
) -> DataFrame:
    """Compute lifetime and recent statistics from the records received before each month's start.

    Records that become visible, enter the recent window and leave it at the same cutoffs are
    pre-aggregated, so only their sums are exploded per cutoff.
    """
    if first_cutoff.day != 1 or last_cutoff.day != 1:
        raise ValueError("A cutoff is the first day of a month.")
    first_cutoff_sql = f"DATE '{first_cutoff}'"
    last_cutoff_sql = f"DATE '{last_cutoff}'"
    cutoff_bounds = {
        "known_from": f"greatest(add_months({utc_month('arrived_at')}, 1), {first_cutoff_sql})",
        "recent_from": f"add_months({utc_month('created')}, 1)",
        "recent_to": utc_month(add_duration("created", windows.size)),
    }
    aggs = aliased_columns(
        **count_and_average_aggs("lifetime"),
        **count_and_average_aggs("recent", "cutoff BETWEEN recent_from AND recent_to"),
    )
    return (
        stats.to_partial_stats(log, **cutoff_bounds)
        .where(f"known_from <= {last_cutoff_sql}")
        .groupBy("course_id", *cutoff_bounds)
        .agg(*aliased_columns(**stats.SUM_AGGS))
        .selectExpr(
            "*",
            f"explode(sequence(known_from, {last_cutoff_sql}, INTERVAL 1 MONTH)) AS cutoff",
        )
        .groupBy("course_id", "cutoff")
        .agg(*aggs)
    )
