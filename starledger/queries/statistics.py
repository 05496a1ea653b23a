"""Batch queries for lifetime, windowed and daily rating statistics and derived reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.records import IS_COUNTABLE, RATING_RECORD_COLUMNS
from starledger.operators import (
    changelogs,
    expiry,
    screening,
    stats,
    trends,
    versions,
    windows,
)
from starledger.operators.keyed import aggregate_stats_by_key
from starledger.plans.maintained import DailyTable, LifetimeTable
from starledger.queries import REPORT_TIME, split_loads_by_arrival
from starledger.session import new_run_folder
from starledger.sources.tables import read_table


def course_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's count, average and star histogram, excluding suspect reviews."""
    countable_df = read_table(spark, data_dir, "reviews").where(IS_COUNTABLE)
    return stats.compute_lifetime_stats(
        screening.screen(countable_df).where(screening.IS_VALID)
    )


def lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-course statistics over the full review log, assuming it is already screened."""
    return stats.compute_lifetime_stats(read_table(spark, data_dir, "reviews"))


def incremental_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the review log into the saved lifetime statistics and return the updated table."""
    saved_stats_df = read_table(spark, data_dir, "served_lifetime")
    table = LifetimeTable(
        spark, new_run_folder(spark, "lifetime-table"), saved_stats_df
    )
    table.add("reviews", read_table(spark, data_dir, "reviews"))
    return table.read()


def daily_stats(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Load the review log into the daily table and return its statistics per course and day."""
    table = DailyTable(spark, new_run_folder(spark, "daily-table"))
    for load_id, load_df in split_loads_by_arrival(
        read_table(spark, data_dir, "reviews"), now
    ).items():
        table.add(load_id, load_df)
    return table.read()


def hopping_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-course statistics over 91-day hopping windows with a one-day slide."""
    return windows.compute_hopping_stats(read_table(spark, data_dir, "reviews"))


def recent_stats(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each active course's statistics for the day of ``now`` and the previous 90 days."""
    return windows.compute_recent_stats(read_table(spark, data_dir, "reviews"), now)


def fresh_reviews(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return records at most 91 days old, with current-window and retention flags."""
    return windows.filter_fresh_reviews(
        read_table(spark, data_dir, "reviews"), now
    ).select(
        "record_id",
        "review_id",
        "course_id",
        "created",
        "in_current_window",
        "unexpired",
    )


def ttl_stats(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute per-course statistics over deduplicated reviews from the last 90 days."""
    return expiry.ttl_stats(read_table(spark, data_dir, "reviews"), now)


def current_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime statistics from the latest version of each unretracted review."""
    reviews_df = read_table(spark, data_dir, "reviews").selectExpr(
        *RATING_RECORD_COLUMNS, "modified"
    )
    return stats.compute_lifetime_stats(
        versions.get_active_reviews(versions.compute_review_states(reviews_df))
    )


def lifetime_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's running lifetime statistics after every record, in arrival order."""
    return changelogs.build_lifetime_changelog(read_table(spark, data_dir, "reviews"))


def recent_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's 91-day statistics as of each record's creation time."""
    return changelogs.build_recent_changelog(read_table(spark, data_dir, "reviews"))


def month_end_stats(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2024, 2, 1),
    last_cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Compute month-end snapshots of each course's lifetime and 91-day statistics."""
    return trends.compute_month_end_stats(
        read_table(spark, data_dir, "reviews"), first_cutoff, last_cutoff
    )


def recent_vs_lifetime(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compare each course's recent rating with its previous 91-day and lifetime ratings."""
    return trends.compare_recent_to_lifetime(
        read_table(spark, data_dir, "reviews"), now
    )


def top_courses(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top 20 courses by lifetime rating and by rating over the last 91 days."""
    return trends.top_courses(
        windows.compute_feed_stats(read_table(spark, data_dir, "reviews"), now)
    )


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by course and month, with subtotals and a grand total."""
    return stats.compute_stats_rollup(read_table(spark, data_dir, "reviews"))


def stats_by_caller_rules(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute lifetime and recent statistics per reviewer name, with ``modified`` as event time."""
    return aggregate_stats_by_key(
        read_table(spark, data_dir, "reviews"),
        now,
        key="trim(reviewer.display_name)",
        time="IF(modified <= arrived_at, modified, NULL)",
    )
