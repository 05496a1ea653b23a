"""Fraud models trained on moderator verdicts, as a replacement for the placeholder hash rule.

Both are logistic regressions over hashed tokens. The batch model also uses context features from
other reviews on the same day, so it ranks stored reviews best. The screening model uses only
record-level features, so it runs on a stream with no state and no shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from starledger.functions.clock import timestamp_literal
from starledger.functions.records import IS_REVIEW
from starledger.functions.sql import double_literal, aliased_columns
from starledger.models import features
from starledger.models.features import log_bucket
from starledger.operators.dedup import first_per_key
from starledger.operators.joins import lookup_join
from starledger.operators.screening import FRAUD_PERCENT, screen_by
from starledger.scratch import materialize
from starledger.sources import folders

REGULARIZATION = 0.0005
MAX_ITERATIONS = 30
THRESHOLD_STEPS = 10_000

_CONTEXT_FEATURES = {
    "peers": log_bucket("peers"),
    "lift": log_bucket("2 * lift"),
    "rated_lift": f"concat(rating, '/', string({log_bucket('lift')}))",
    "author_reviews": log_bucket("author_reviews"),
    "author_lift": log_bucket("2 * author_lift"),
}


def train_and_score(
    log: DataFrame, verdicts: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the verdicts before ``cutoff``, save the model, and score every distinct review.

    ``split`` is ``train``, ``test`` for reviews first labelled at or after the cutoff, or
    ``unlabelled``. Later verdicts only determine ``split`` and the evaluation label ``is_fraud``.
    """
    reviews = features.build_review_context(log).join(
        _build_labels(verdicts, cutoff), "review_id", "left"
    )
    features_df = _vectors(materialize(reviews), **_CONTEXT_FEATURES)
    model = _fit_and_save(features_df, model_path)
    split_expr = "IF(early_label IS NOT NULL, 'train', IF(is_fraud IS NULL, 'unlabelled', 'test'))"
    return _with_fraud_score(model, features_df).selectExpr(
        "review_id", "course_id", f"{split_expr} AS split", "fraud_score", "is_fraud"
    )


def evaluate_holdout(scores: DataFrame) -> dict[str, float | None]:
    """Return the test set's class counts and its ROC AUC, which is None unless both classes occur."""
    test_df = scores.where("split = 'test'").selectExpr(
        "fraud_score", "double(is_fraud) AS label"
    )
    fraud_count, non_fraud_count = test_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
    roc_auc = evaluator.evaluate(test_df) if fraud_count and non_fraud_count else None
    return {
        "test_frauds": fraud_count,
        "test_honest": non_fraud_count,
        "area_under_roc": roc_auc,
    }


def train_screening_model(
    log: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    path: str,
    fraud_percent: float = FRAUD_PERCENT,
) -> None:
    """Train on the data available before ``cutoff`` and save the model to a new directory.

    The threshold is calibrated to flag at most ``fraud_percent`` of the records received by then.
    """
    history_df = log.where(f"{IS_REVIEW} AND arrived_at < {timestamp_literal(cutoff)}")
    labels = _build_labels(verdicts, cutoff).where("early_label IS NOT NULL")
    train_df = first_per_key(
        lookup_join(history_df, labels, ["review_id"]), ["review_id"], "record_id"
    )
    classifier = _fit_and_save(_vectors(train_df), f"{path}/weights")
    threshold = _find_score_threshold(
        _with_fraud_score(classifier, _vectors(history_df)), fraud_percent / 100
    )
    folders.write_text(log.sparkSession, repr(threshold), f"{path}/threshold")


class ScreeningModel:
    """A screening rule that loads a saved model and flags records scoring above its threshold."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.threshold = float(folders.read_text(spark, f"{path}/threshold"))
        self._classifier = LogisticRegressionModel.load(f"{path}/weights")

    def __call__(self, log: DataFrame) -> DataFrame:
        """Add ``fraud_score`` and ``route`` columns to a batch or streaming DataFrame."""
        scored_df = _with_fraud_score(self._classifier, _vectors(log))
        is_valid = f"fraud_score <= {double_literal(self.threshold)}"
        return screen_by(scored_df.selectExpr(*log.columns, "fraud_score"), is_valid)


def _find_score_threshold(scored_df: DataFrame, max_fraction: float) -> float:
    """Return the lowest score on a fixed grid that at most ``max_fraction`` of records exceed."""
    bucket_counts = scored_df.groupBy(
        *aliased_columns(step=f"ceil(fraud_score * {THRESHOLD_STEPS})")
    ).count()
    histogram = sorted(bucket_counts.collect(), reverse=True)
    remaining = max_fraction * sum(count for _, count in histogram)
    for bucket, count in histogram:
        remaining -= count
        if remaining < 0:
            return bucket / THRESHOLD_STEPS
    return 0.0 if histogram else 1.0


def _build_labels(verdicts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each labelled review's latest label and its label as of ``cutoff``."""
    label_aggs = aliased_columns(
        is_fraud="max_by(is_fraud, label_id)",
        early_label=f"max_by(is_fraud, IF(labeled_at < {timestamp_literal(cutoff)}, label_id, NULL))",
    )
    return verdicts.where("is_fraud IS NOT NULL").groupBy("review_id").agg(*label_aggs)


def _vectors(reviews: DataFrame, **extra_features: str) -> DataFrame:
    tokens_expr = f"concat({features.TERMS}, {features.feature_tokens(**features.RECORD_FEATURES, **extra_features)})"
    words_df = reviews.selectExpr("*", f"{features.WORDS} AS words")
    return _hash_features(words_df.selectExpr("*", f"{tokens_expr} AS tokens"))


def _hash_features(tokenized_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=features.HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(tokenized_df)


def _fit_and_save(features_df: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit and save a model, then return it reloaded from ``path``.

    A freshly fitted model references its session, which can't always be serialized to executors.
    """
    train_df = features_df.where("early_label IS NOT NULL").selectExpr(
        "features", "double(early_label) AS label"
    )
    # One placeholder row per class keeps the fit defined when labels are scarce or single-class.
    placeholder_df = features_df.sparkSession.sql(
        "SELECT array('') AS tokens, explode(array(0D, 1D)) AS label"
    )
    estimator = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, standardization=False
    )
    estimator.fit(
        materialize(train_df.unionByName(_hash_features(placeholder_df).drop("tokens")))
    ).save(path)
    return LogisticRegressionModel.load(path)


def _with_fraud_score(
    model: LogisticRegressionModel, features_df: DataFrame
) -> DataFrame:
    return model.transform(features_df).withColumn(
        "fraud_score", vector_to_array("probability")[1]
    )
