"""Streaming fraud screening that uses a trained model instead of the hash rule."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.clock import timestamp_literal
from starledger.functions.records import IS_REVIEW
from starledger.models.fraud import ScreeningModel, train_screening_model
from starledger.sources import folders
from starledger.streaming.job import Job
from starledger.streaming.records import SCREENED_RECORDS, start_screening

SCORED_RECORDS_SCHEMA = f"{SCREENED_RECORDS}, fraud_score double"


def start_model_screening(
    log: DataFrame,
    history: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    path: str,
    job: Job,
) -> StreamingQuery:
    """Route reviews arriving at or after ``cutoff`` using a model trained on earlier ``history``.

    The first run trains the model and saves it, including its threshold, with the job's state.
    Every run loads the saved model, so predictions are consistent across restarts.
    """
    spark = log.sparkSession
    model_path = job.folder(spark, "model")
    folders.publish(
        spark, partial(train_screening_model, history, verdicts, cutoff), model_path
    )
    reviews = log.where(f"{IS_REVIEW} AND arrived_at >= {timestamp_literal(cutoff)}")
    return start_screening(reviews, path, job, ScreeningModel(spark, model_path))
