"""Measure the impact of fraud screening on statistics and evaluate it against moderator labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starledger.functions import ratings
from starledger.functions.hashing import BUCKETS, record_bucket
from starledger.functions.records import IS_COUNTABLE
from starledger.functions.sql import aliased_columns
from starledger.operators import stats
from starledger.operators.dedup import first_per_key
from starledger.operators.joins import lookup_join
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.operators.screening import FRAUD, IS_FRAUD, IS_VALID, VALID
from starledger.operators.trends import count_and_average_aggs
from starledger.scratch import materialize


def get_review_labels(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label for each ``review_id``."""
    decided_verdicts = verdicts.where("is_fraud IS NOT NULL")
    return decided_verdicts.groupBy("review_id").agg(
        *aliased_columns(is_fraud="max_by(is_fraud, label_id)")
    )


def compute_screening_impact(screened: DataFrame) -> DataFrame:
    """Compute each course's count and average before and after screening, and its fraud rate."""
    agg_exprs = aliased_columns(
        **count_and_average_aggs("all"),
        **count_and_average_aggs("valid", IS_VALID),
        fraud_records=f"count_if({IS_FRAUD})",
        fraud_share=f"count_if({IS_FRAUD}) / count(*)",
    )
    return (
        stats.to_partial_stats(screened, route="route")
        .groupBy("course_id")
        .agg(*agg_exprs)
    )


def sweep_fraud_percent(review_log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the hash rule's confusion matrix, precision and recall at each threshold (0-100%).

    Each labelled review is evaluated once, using its first record. Only labelled reviews are
    hashed, and all 101 thresholds are computed from cumulative sums over their bucket histogram.
    """
    labelled_records = lookup_join(
        review_log, get_review_labels(verdicts), ["review_id"]
    ).select("review_id", "record_id", "is_fraud", record_bucket().alias("bucket"))
    bucket_histogram = (
        first_per_key(labelled_records, ["review_id"], "record_id")
        .groupBy(*aliased_columns(fraud_percent="coalesce(bucket + 1, 0)"))
        .agg(
            *aliased_columns(
                frauds="count_if(is_fraud)", honest="count_if(NOT is_fraud)"
            )
        )
    )
    thresholds = review_log.sparkSession.range(BUCKETS + 1).selectExpr(
        "int(id) AS fraud_percent"
    )
    return (
        thresholds.join(bucket_histogram, "fraud_percent", "left")
        .fillna(0)
        .selectExpr(
            "fraud_percent",
            "sum(frauds) OVER (ORDER BY fraud_percent) AS true_positives",
            "sum(honest) OVER (ORDER BY fraud_percent) AS false_positives",
            "sum(frauds) OVER () AS all_frauds",
            "sum(honest) OVER () AS all_honest",
        )
        .selectExpr(
            "fraud_percent",
            "true_positives",
            "false_positives",
            "all_frauds - true_positives AS false_negatives",
            "all_honest - false_positives AS true_negatives",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, all_frauds) AS recall_rate",
        )
    )


def find_verdict_flips(screened: DataFrame) -> DataFrame:
    """Find reviews with records routed as both valid and fraud, and count their route changes."""
    routes = materialize(
        screened.where("review_id IS NOT NULL").selectExpr(
            "review_id", "record_id", f"{IS_VALID} AS is_valid"
        )
    )
    flipped_reviews = (
        routes.groupBy("review_id")
        .agg(*aliased_columns(flipped="min(is_valid) <> max(is_valid)"))
        .where("flipped")
    )
    flipped_records = materialize(
        lookup_join(routes, flipped_reviews, ["review_id"], "left_semi")
    )
    previous_agg = RunningAggregate(
        "max", "struct(record_id, is_valid)", ("review_id",)
    )
    agg_exprs = aliased_columns(
        valid_records="count_if(is_valid)",
        fraud_records="count_if(NOT is_valid)",
        flips="count_if(is_valid <> previous.is_valid)",
        first_route=f"IF(min_by(is_valid, record_id), '{VALID}', '{FRAUD}')",
        last_route=f"IF(max_by(is_valid, record_id), '{VALID}', '{FRAUD}')",
    )
    with_previous = with_running_aggregates(
        flipped_records, ["record_id"], {"previous": previous_agg}, inclusive=False
    )
    return with_previous.groupBy("review_id").agg(*agg_exprs)


def get_pending_corrections(
    review_log: DataFrame, verdicts: DataFrame, sent_corrections: DataFrame
) -> DataFrame:
    """Return the records to append to ``sent_corrections`` to exclude fraud from the statistics.

    Each countable record of a review labelled fraud is re-emitted with a negated rating and
    ``reversal`` 1. If the verdict is later overturned, the record is restored with ``reversal`` -1.
    """
    fraud_labels = get_review_labels(verdicts).where("is_fraud")
    active_reversals = (
        sent_corrections.groupBy("record_id")
        .agg(*aliased_columns(net="sum(reversal)"))
        .where("net > 0")
    )
    countable_records = review_log.where(IS_COUNTABLE)
    reversals = (
        lookup_join(countable_records, fraud_labels, ["review_id"], "left_semi")
        .join(active_reversals, "record_id", "left_anti")
        .withColumns({"rating": expr(ratings.NEGATED_RATING), "reversal": lit(1)})
    )
    reversed_records = countable_records.join(
        active_reversals, "record_id", "left_semi"
    )
    restorations = lookup_join(
        reversed_records, fraud_labels, ["review_id"], "left_anti"
    )
    return reversals.unionByName(restorations.withColumn("reversal", lit(-1)))


def compute_corrected_stats(review_log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute lifetime statistics with corrections applied, plus the net ``reversals`` count."""
    partial_stats = stats.aggregate_partial_stats(
        review_log.unionByName(corrections, allowMissingColumns=True)
    )
    reversal_counts = corrections.groupBy("course_id").agg(
        *aliased_columns(reversals="sum(reversal)")
    )
    return stats.finalize_stats(
        partial_stats.join(reversal_counts, "course_id", "left"),
        trailing=["coalesce(reversals, 0) AS reversals"],
    )
