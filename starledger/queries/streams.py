"""Queries that replay a full table through a streaming job and return the final output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.sql import aliased_columns
from starledger.queries import REPORT_TIME, create_job
from starledger.schemas import REVIEW_LOG_SCHEMA, STATISTIC_SCHEMA, STATISTIC_COLUMNS
from starledger.sources.feed import StatsFeed
from starledger.sources.folders import read_parquet
from starledger.sources.stored import LoadLog, StoredTable
from starledger.sources.tables import read_table, stream_table
from starledger.streaming import edits, expiry, records, totals, windows
from starledger.streaming.job import await_queries

_VALUE_COLUMNS = STATISTIC_COLUMNS[1:]


def aggregate_reviews_job(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Run the aggregation job and return the latest published statistics per feed and course."""
    job, run_dir = create_job(spark, "aggregation")
    feed = StatsFeed(spark, f"{run_dir}/feeds")
    review_stream = stream_table(spark, data_dir, "reviews")
    await_queries(
        *totals.start_aggregation(review_stream, feed, f"{run_dir}/unusable", job, now)
    )
    return feed.latest().selectExpr("feed", *STATISTIC_COLUMNS)


def stream_frames_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lifetime statistics per course from the binary review stream."""
    job, run_dir = create_job(spark, "frame-stats")
    feed = StatsFeed(spark, f"{run_dir}/feeds")
    frame_stream = stream_table(spark, data_dir, "review_frames")
    totals.run_frame_stats(frame_stream, feed, f"{run_dir}/frames", job)
    return feed.latest().selectExpr(*STATISTIC_COLUMNS)


def stream_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the stream from saved lifetime statistics and return the updated serving table."""
    job, run_dir = create_job(spark, "lifetime-takeover")
    serving_table = StoredTable(
        spark, f"{run_dir}/serving", STATISTIC_SCHEMA, ["course_id"], history=False
    )
    review_stream = stream_table(spark, data_dir, "reviews")
    saved_stats_df = read_table(spark, data_dir, "served_lifetime")
    await_queries(
        totals.start_lifetime_takeover(
            review_stream, saved_stats_df, serving_table, job
        )
    )
    return serving_table.read()


def stream_hopping_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published statistics per course and 91-day window."""
    job, run_dir = create_job(spark, "hopping")
    feed = StatsFeed(spark, f"{run_dir}/feeds", windows.WINDOW_COLUMNS)
    await_queries(
        windows.start_hopping_stats(stream_table(spark, data_dir, "reviews"), feed, job)
    )
    latest_df = feed.latest("window_start")
    return latest_df.selectExpr(
        "course_id", "window_start", "window_end", *_VALUE_COLUMNS
    )


def stream_recent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's latest 91-day statistics, advancing the window by arrival time."""
    job, run_dir = create_job(spark, "recent")
    feed = StatsFeed(spark, f"{run_dir}/feeds", windows.RECENT_COLUMNS)
    await_queries(
        windows.start_recent_stats(stream_table(spark, data_dir, "reviews"), feed, job)
    )
    return feed.latest().selectExpr("course_id", "window_end", *_VALUE_COLUMNS)


def stats_changelog_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime feed with one message per updated course and arrival date."""
    job, run_dir = create_job(spark, "daily-changelog")
    feed = windows.get_daily_feed_table(spark, f"{run_dir}/feed")
    await_queries(
        windows.start_daily_changelog(
            stream_table(spark, data_dir, "reviews"), feed, job
        )
    )
    return feed.read().drop("last_record_id")


def stream_ttl_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with a 90-day TTL, keeping the first arrival of each unexpired review."""
    job, run_dir = create_job(spark, "dedup")
    admitted_log = LoadLog(spark, f"{run_dir}/admitted", REVIEW_LOG_SCHEMA)
    await_queries(
        expiry.start_dedup(stream_table(spark, data_dir, "reviews"), admitted_log, job)
    )
    return admitted_log.read().select(
        "record_id", "review_id", "course_id", "rating", "created"
    )


def stream_ttl_retractions(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the changelog of admitted reviews, with TTL retractions up to ``now``."""
    job, run_dir = create_job(spark, "retractions")
    signed_reviews = expiry.SignedReviews(spark, f"{run_dir}/signed", job)
    await_queries(
        signed_reviews.start(stream_table(spark, data_dir, "reviews"), until=now)
    )
    signed_reviews.sweep(now)
    return signed_reviews.feed.read().select(
        "record_id",
        "kind",
        "review_id",
        "course_id",
        "rating",
        "created",
        "effective_at",
    )


def expiring_stats_job(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each course's latest published statistics over deduplicated, unexpired reviews."""
    job, run_dir = create_job(spark, "expiring-stats")
    signed_reviews = expiry.SignedReviews(spark, f"{run_dir}/signed", job)
    feed = StatsFeed(spark, f"{run_dir}/feeds")
    expiry.run_expiring_stats(
        stream_table(spark, data_dir, "reviews"), signed_reviews, feed, job, now
    )
    return feed.latest().selectExpr(*STATISTIC_COLUMNS)


def stream_edit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog in which each edit retracts the old rating and adds the new one."""
    job, run_dir = create_job(spark, "edits")
    review_stream = stream_table(spark, data_dir, "reviews")
    await_queries(
        edits.start_edit_corrections(review_stream, f"{run_dir}/corrections", job)
    )
    return LoadLog(spark, f"{run_dir}/corrections", edits.CORRECTIONS_SCHEMA).read()


def stream_review_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the review stream and summarize it by arrival month and source partition."""
    job, run_dir = create_job(spark, "archive")
    await_queries(
        records.start_archive(
            stream_table(spark, data_dir, "reviews"), f"{run_dir}/archive", job
        )
    )
    agg_exprs = aliased_columns(
        records="count(*)",
        empty_records="count_if(review_id IS NULL)",
        first_record_id="min(record_id)",
        last_record_id="max(record_id)",
        content_chars="sum(coalesce(length(content), 0))",
    )
    archive_df = read_parquet(spark, records.ARCHIVED_RECORDS, f"{run_dir}/archive")
    return archive_df.groupBy("arrival_month", "source_partition").agg(*agg_exprs)
