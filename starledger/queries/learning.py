"""Queries for fraud rings, risk propagation, bias-adjusted ratings and trained models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.models import anomaly, rating_bias, risk_spread
from starledger.operators import rings
from starledger.plans import training
from starledger.queries import TRAINING_CUTOFF, create_job
from starledger.session import new_run_folder
from starledger.sources.folders import read_parquet
from starledger.sources.tables import read_table, stream_table
from starledger.streaming.job import await_queries
from starledger.streaming.learned import SCORED_RECORDS_SCHEMA, start_model_screening


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly review the same courses on the same days."""
    return rings.find_author_rings(read_table(spark, data_dir, "reviews"))


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's risk by propagating fraud labels to co-reviewers."""
    labels = read_table(spark, data_dir, "fraud_labels")
    return risk_spread.propagate_risk(read_table(spark, data_dir, "reviews"), labels)


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute course ratings adjusted for author bias, with shrinkage for small samples."""
    return rating_bias.compute_bias_adjusted_ratings(
        read_table(spark, data_dir, "reviews")
    )


def fraud_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score every review with a fraud model trained on labels from before ``cutoff``."""
    log = read_table(spark, data_dir, "reviews")
    labels = read_table(spark, data_dir, "fraud_labels")
    scores = training.train_fraud_model(
        log, labels, cutoff, new_run_folder(spark, "fraud-model")
    )
    return scores.drop("is_fraud")


def stream_model_screening(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score and route records arriving from ``cutoff`` on, with a model trained on earlier data."""
    job, run_dir = create_job(spark, "model-screening")
    log = stream_table(spark, data_dir, "reviews")
    history = read_table(spark, data_dir, "reviews")
    labels = read_table(spark, data_dir, "fraud_labels")
    await_queries(
        start_model_screening(log, history, labels, cutoff, f"{run_dir}/routes", job)
    )
    routed = read_parquet(spark, SCORED_RECORDS_SCHEMA, f"{run_dir}/routes")
    return routed.select("record_id", "review_id", "course_id", "fraud_score", "route")


def rating_text_mismatch(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent review's rating from its text and flag mismatches with the actual one."""
    log = read_table(spark, data_dir, "reviews")
    run_dir = new_run_folder(spark, "text-rating")
    return training.train_text_rating(log, cutoff, run_dir).drop("baseline_rating")


def review_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reviews by an anomaly score based on their timing, rating, text and author."""
    return anomaly.compute_anomaly_scores(read_table(spark, data_dir, "reviews"))
