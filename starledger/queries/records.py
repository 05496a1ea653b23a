"""Queries on the review log: encoding, data quality, timing and versioning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.records import FLAT_REVIEW_COLUMNS
from starledger.operators import expiry, feeds, timing, versions
from starledger.plans import splitting
from starledger.plans.maintained import CurrentReviews
from starledger.queries import REPORT_TIME, split_loads_by_arrival
from starledger.schemas import FEEDS, REVIEW_FIELDS
from starledger.session import new_run_folder
from starledger.sources import avro_files
from starledger.sources.tables import read_table


def avro_review_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through Avro files."""
    run_dir = new_run_folder(spark, "avro-reviews")
    log = read_table(spark, data_dir, "reviews")
    avro_files.write_reviews(log, f"{run_dir}/reviews", f"{run_dir}/unfit")
    return avro_files.read_reviews(spark, f"{run_dir}/reviews").selectExpr(
        *FLAT_REVIEW_COLUMNS
    )


def avro_stats_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip both serving tables through Avro files, with one directory per feed."""
    run_dir = new_run_folder(spark, "avro-stats")
    for feed, table in zip(FEEDS, ("served_lifetime", "served_recent")):
        avro_files.write_statistics(
            read_table(spark, data_dir, table), f"{run_dir}/{feed}"
        )
    return feeds.union_feeds(
        *(avro_files.read_statistics(spark, f"{run_dir}/{feed}") for feed in FEEDS)
    )


def decode_review_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each frame of the binary log, returning its status and, if valid, its review."""
    encoded = read_table(spark, data_dir, "review_frames")
    decoded = splitting.write_decoded(encoded, new_run_folder(spark, "decoded-frames"))
    return decoded.selectExpr("frame_id", "status", *REVIEW_FIELDS)


def encode_review_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every complete record as a framed binary message for consumers of the log."""
    run_dir = new_run_folder(spark, "encoded-frames")
    log = read_table(spark, data_dir, "reviews")
    encoded = splitting.write_encoded(log, f"{run_dir}/frames", f"{run_dir}/unfit")
    return encoded.selectExpr(
        "record_id", "course_key", "lower(hex(payload)) AS payload_hex"
    )


def validate_review_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log and return the quarantined records with their reject reasons."""
    log = read_table(spark, data_dir, "reviews")
    return (
        splitting.write_validated(log, new_run_folder(spark, "validated"))
        .where("output = 'quarantine'")
        .select("record_id", "review_id", "course_id", "rating", "reason")
    )


def event_time(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each record's event time and the source it was derived from."""
    timestamped = timing.with_event_time(read_table(spark, data_dir, "reviews"), now)
    return timestamped.select("record_id", "source_partition", "event_time", "origin")


def late_window_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the window updates that would be dropped as late under each grace period."""
    return timing.count_dropped_window_updates(read_table(spark, data_dir, "reviews"))


def current_reviews(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Merge the log into the current reviews table and return its contents."""
    table = CurrentReviews(spark, new_run_folder(spark, "current-reviews"))
    for load_id, records in split_loads_by_arrival(
        read_table(spark, data_dir, "reviews"), now
    ).items():
        table.add(load_id, records)
    output_cols = ("record_id", "course_id", "rating", "content", "created", "modified")
    return table.read().select("review_id", *output_cols, "deliveries")


def repeat_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redelivered, edited and retracted reviews that distort each course's statistics."""
    return versions.count_duplicate_deliveries(read_table(spark, data_dir, "reviews"))


def unmatched_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retractions that had no matching review when they arrived."""
    return versions.find_unmatched_retractions(read_table(spark, data_dir, "reviews"))


def held_reviews_per_day(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count the reviews that the expiry jobs admit, retract and retain per day."""
    return expiry.held_per_day(read_table(spark, data_dir, "reviews"), now)


def course_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's title and URL history with validity periods (SCD Type 2)."""
    return versions.build_course_title_history(read_table(spark, data_dir, "reviews"))
