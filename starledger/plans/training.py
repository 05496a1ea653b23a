"""Train a model, store its scores, and report evaluation metrics on held-out reviews."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.models import fraud, text_rating
from starledger.plans.splitting import write_partitioned
from starledger.sources import folders

logger = logging.getLogger(__name__)


def train_fraud_model(
    log: DataFrame, labels: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train the fraud model, write ``model``, ``scores`` and ``quality``, and return the scores."""
    scores = fraud.train_and_score(log, labels, cutoff, f"{output_dir}/model")
    scores = write_partitioned(scores, f"{output_dir}/scores")
    _write_metrics(
        log.sparkSession, fraud.evaluate_holdout(scores), f"{output_dir}/quality"
    )
    return scores


def train_text_rating(log: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Train the text model, write ``predictions`` and ``quality``, and return the predictions."""
    predictions = write_partitioned(
        text_rating.predict_ratings_from_text(log, cutoff), f"{output_dir}/predictions"
    )
    _write_metrics(
        log.sparkSession, text_rating.compute_rmse(predictions), f"{output_dir}/quality"
    )
    return predictions


def _write_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    logger.info("Model quality: %s", metrics)
    folders.write_text(spark, json.dumps(metrics), path)
