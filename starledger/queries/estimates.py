"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.sql import aliased_columns
from starledger.operators import pages, sketches
from starledger.plans.splitting import write_partitioned
from starledger.queries import create_job
from starledger.session import new_run_folder
from starledger.sources.stored import StoredTable
from starledger.sources.tables import read_table, stream_table
from starledger.streaming.bursts import start_heavy_hitter_summary
from starledger.streaming.job import await_queries


def approx_course_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct author names per course."""
    return sketches.estimate_course_authors(read_table(spark, data_dir, "reviews"))


def approx_window_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site-wide distinct author names per 91-day window from stored daily sketches."""
    daily_sketches = sketches.build_daily_author_sketches(
        read_table(spark, data_dir, "reviews")
    )
    return sketches.estimate_window_authors(
        write_partitioned(daily_sketches, new_run_folder(spark, "daily-authors"))
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of record arrival delay."""
    return sketches.estimate_arrival_delays(read_table(spark, data_dir, "reviews"))


def approx_busiest_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter courses (about 1% or more of the stream) using a fixed-size summary."""
    job, run_dir = create_job(spark, "busiest")
    schema_and_keys = (sketches.HEAVY_HITTER_SCHEMA, ["course_id"])
    summary = StoredTable(spark, f"{run_dir}/summary", *schema_and_keys, history=False)
    await_queries(
        start_heavy_hitter_summary(
            stream_table(spark, data_dir, "reviews"), summary, job
        )
    )
    return sketches.get_heavy_hitter_courses(summary.read())


def approx_seen_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each crawled review id may be in the log, using a stored Bloom filter."""
    bloom_filter = sketches.build_bloom_filter(read_table(spark, data_dir, "reviews"))
    crawled_ids = (
        pages.get_successful_fetches(read_table(spark, data_dir, "api_fetches"))
        .selectExpr(f"explode({pages.result_ids()}) AS review_id")
        .groupBy("review_id")
        .agg(*aliased_columns(times_crawled="count(*)"))
    )
    return sketches.with_maybe_seen(
        crawled_ids, write_partitioned(bloom_filter, new_run_folder(spark, "id-filter"))
    )
