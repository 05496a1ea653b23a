"""Queries for review screening, routing, their impact on statistics, and fraud signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.hashing import text_bucket
from starledger.operators import moderation, screening, signals
from starledger.plans import splitting
from starledger.plans.maintained import CorrectionFeed
from starledger.queries import REPORT_TIME, create_job
from starledger.session import new_run_folder
from starledger.sources.folders import read_parquet
from starledger.sources.stored import LoadLog
from starledger.sources.tables import read_table, stream_table
from starledger.streaming import bursts, records
from starledger.streaming.job import await_queries
from starledger.streaming.verdicts import (
    MATCHED_VERDICTS_SCHEMA,
    start_verdict_matching,
)


def screen_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the screening job and return each record's bucket and route from both outputs."""
    job, run_dir = create_job(spark, "screening")
    await_queries(
        records.start_screening(
            stream_table(spark, data_dir, "reviews"), f"{run_dir}/routes", job
        )
    )
    routed_df = read_parquet(
        spark, f"{records.SCREENED_RECORDS}, bucket int", f"{run_dir}/routes"
    )
    return routed_df.select("record_id", "review_id", "course_id", "bucket", "route")


def screen_reviews_text_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a bucket and route using a hash that is portable across SQL engines."""
    screened_df = screening.screen(
        read_table(spark, data_dir, "reviews"), bucket=text_bucket
    )
    return screened_df.select("record_id", "review_id", "bucket", "route")


def route_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records to their triage branches and return each record's route."""
    reviews_df = read_table(spark, data_dir, "reviews")
    run_dir = new_run_folder(spark, "branches")
    routed_df = splitting.write_branches(reviews_df, screening.TRIAGE_RULES, run_dir)
    return routed_df.select("record_id", "review_id", "route", "rules_matched")


def route_metrics(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Write the routes and return the metrics observed for valid, fraud and recent records."""
    reviews_df = read_table(spark, data_dir, "reviews")
    return splitting.write_routes_with_metrics(
        reviews_df, new_run_folder(spark, "routes"), now
    )


def screening_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each course's review count and average rating before and after screening."""
    return moderation.compute_screening_impact(
        screening.screen(read_table(spark, data_dir, "reviews"))
    )


def screening_share_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hash rule against moderator verdicts at every fraud percentage."""
    verdicts_df = read_table(spark, data_dir, "fraud_labels")
    return moderation.sweep_fraud_percent(
        read_table(spark, data_dir, "reviews"), verdicts_df
    )


def verdict_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with records on both the valid and fraud routes."""
    return moderation.find_verdict_flips(
        screening.screen(read_table(spark, data_dir, "reviews"))
    )


def moderation_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime statistics after reversing reviews labeled as fraud."""
    reviews_df = read_table(spark, data_dir, "reviews")
    correction_feed = CorrectionFeed(spark, new_run_folder(spark, "corrections"))
    correction_feed.update(reviews_df, read_table(spark, data_dir, "fraud_labels"))
    return moderation.compute_corrected_stats(reviews_df, correction_feed.read())


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually high review volume for a course."""
    return signals.detect_review_bursts(read_table(spark, data_dir, "reviews"))


def review_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's risk signals using only data available when it arrived."""
    return signals.compute_risk_signals(read_table(spark, data_dir, "reviews"))


def stream_burst_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records flagged in a burst of identical ratings for a course within one hour."""
    job, run_dir = create_job(spark, "burst-screening")
    suspect_log = LoadLog(spark, f"{run_dir}/suspects", bursts.SUSPECT_RECORDS_SCHEMA)
    await_queries(
        bursts.start_burst_screening(
            stream_table(spark, data_dir, "reviews"), suspect_log, job
        )
    )
    return suspect_log.read()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each verdict to its review's records that arrived within 14 days of it."""
    job, run_dir = create_job(spark, "verdict-matching")
    review_stream = stream_table(spark, data_dir, "reviews")
    verdict_stream = stream_table(spark, data_dir, "fraud_labels")
    await_queries(
        start_verdict_matching(review_stream, verdict_stream, f"{run_dir}/pairs", job)
    )
    return LoadLog(spark, f"{run_dir}/pairs", MATCHED_VERDICTS_SCHEMA).read()
