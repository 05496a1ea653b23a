"""Unsupervised anomaly ranking of reviews, used to detect new kinds of fraud.

Each review is described by a few bucketed features, and each feature scores the surprisal, in bits,
of its value across all reviews. The sum is a histogram-based outlier score (Goldstein and Dengel,
2012). It needs only counts, and its components show a moderator why a review is anomalous.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from starledger.functions import ratings
from starledger.functions.sql import aliased_columns
from starledger.models import features
from starledger.models.features import RECORD_FEATURES, log_bucket
from starledger.operators.joins import lookup_join
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize

# Features for each score component. Every feature is an integer with under 70 distinct values.
FEATURE_GROUPS = {
    "timing": {"lift": log_bucket("lift"), "delay": RECORD_FEATURES["delay"]},
    "rating": {
        "gap": f"int(least(greatest(rint({ratings.RATING_VALUE} - course_average), -6), 6))"
    },
    "text": {
        "length": RECORD_FEATURES["length"],
        "shouted": f"int({features.HAS_SHOUTING})",
    },
    "author": {
        "author_reviews": log_bucket("coalesce(author_reviews, 1)"),
        "author_lift": log_bucket("author_lift"),
    },
}


def compute_anomaly_scores(review_log: DataFrame) -> DataFrame:
    """Return each deduplicated review's feature group scores, total score, top group and rank."""
    feature_exprs = {
        name: expr for group in FEATURE_GROUPS.values() for name, expr in group.items()
    }
    reviews = features.build_review_context(review_log)
    course_averages = reviews.groupBy("course_id").agg(
        *aliased_columns(course_average=f"avg({ratings.RATING_VALUE})")
    )
    featurized = materialize(
        lookup_join(reviews, course_averages, ["course_id"]).select(
            "review_id", "course_id", *aliased_columns(**feature_exprs)
        )
    )
    surprisal_exprs = _build_surprisal_exprs(featurized, list(feature_exprs))
    group_score_exprs = {
        f"{group}_score": " + ".join(surprisal_exprs[name] for name in feature_names)
        for group, feature_names in FEATURE_GROUPS.items()
    }
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in FEATURE_GROUPS
    )
    scored = featurized.select(
        "review_id", "course_id", *aliased_columns(**group_score_exprs)
    ).selectExpr(
        "*",
        f"{' + '.join(group_score_exprs)} AS anomaly_score",
        f"greatest({score_structs}).name AS main_aspect",
    )
    sort_keys = ["-bigint(anomaly_score * 1e9)", "review_id"]
    return with_running_aggregates(
        scored, sort_keys, {"anomaly_rank": RunningAggregate("sum", "1L", ())}
    )


def _build_surprisal_exprs(
    featurized: DataFrame, feature_names: list[str]
) -> dict[str, str]:
    """Build a SQL expression per feature that maps each value to its surprisal in bits."""
    histograms: dict[str, dict[int, int]] = {name: {} for name in feature_names}
    # Safe to collect: one row per feature and value, a few hundred at most for any input size.
    bin_counts = (
        featurized.unpivot([], feature_names, "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    for feature, value, count in bin_counts.collect():
        histograms[feature][value] = count
    surprisal_exprs = {}
    for feature, histogram in histograms.items():
        total = sum(histogram.values())
        when_clauses = " ".join(
            f"WHEN {value} THEN {math.log2(total / count)!r}D"
            for value, count in histogram.items()
        )
        surprisal_exprs[feature] = (
            f"CASE `{feature}` {when_clauses} END" if when_clauses else "0D"
        )
    return surprisal_exprs
