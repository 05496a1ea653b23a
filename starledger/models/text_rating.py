"""Predicts ratings from review text to detect mismatches between the text and the star rating."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from starledger.functions import ratings
from starledger.functions.clock import timestamp_literal
from starledger.functions.sql import double_literal
from starledger.models import features
from starledger.operators.dedup import deduplicate_reviews
from starledger.scratch import materialize

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
MISMATCH_STARS = 2

REGULARIZATION = 0.3
MAX_ITERATIONS = 20


def predict_ratings_from_text(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict a rating from text alone for each non-empty review created at or after ``cutoff``.

    A ridge regression over hashed unigrams and bigrams is trained on the reviews before ``cutoff``.
    ``baseline_rating`` is the training set's mean rating, included for comparison.
    """
    reviews = deduplicate_reviews(
        log, "content", "created", f"{ratings.RATING_VALUE} AS rating_value"
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=features.HASHED_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        materialize(reviews.where("content <> ''"))
        .selectExpr("*", f"{features.WORDS} AS words")
        .selectExpr("*", f"{features.TERMS} AS terms")
    )
    train_df = materialize(
        features_df.where(f"created < {timestamp_literal(cutoff)}").selectExpr(
            "features", "rating_value", f"{_clamp_rating('rating_value')} AS label"
        )
    )
    test_df = features_df.where(f"created >= {timestamp_literal(cutoff)}")
    mean_rating = train_df.selectExpr("avg(rating_value)").first()[0]
    if mean_rating is None:
        mean_rating = (LOWEST_RATING + HIGHEST_RATING) / 2
        predictions = test_df.selectExpr(
            "*", f"{double_literal(mean_rating)} AS prediction"
        )
    else:
        estimator = LinearRegression(
            regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, solver="l-bfgs"
        )
        predictions = estimator.fit(train_df).transform(test_df)
    return predictions.selectExpr(
        "review_id",
        "rating_value",
        f"{_clamp_rating('prediction')} AS predicted_rating",
        f"abs(rating_value - {_clamp_rating('prediction')}) >= {MISMATCH_STARS} AS mismatch",
        f"{double_literal(mean_rating)} AS baseline_rating",
    )


def compute_rmse(predictions: DataFrame) -> dict[str, float | None]:
    """Return the review count and the root mean squared error of the model and the baseline."""
    metrics_df = predictions.selectExpr(
        "count(*) AS reviews",
        "sqrt(avg(pow(rating_value - predicted_rating, 2))) AS model_error",
        "sqrt(avg(pow(rating_value - baseline_rating, 2))) AS baseline_error",
    )
    return metrics_df.first().asDict()


def _clamp_rating(rating_expr: str) -> str:
    return f"least(greatest({rating_expr}, {LOWEST_RATING}D), {HIGHEST_RATING}D)"
