"""Fraud signals for paid reviews: bursts in a course's review volume and author history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions import ratings
from starledger.functions.clock import epoch_day
from starledger.functions.records import AUTHOR
from starledger.functions.sql import aliased_columns
from starledger.operators.dedup import deduplicate_reviews
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize

_DAY_EXPR = f"{epoch_day('created')} AS day"
_RATING_VALUE_EXPR = f"{ratings.RATING_VALUE} AS rating_value"


def detect_review_bursts(
    review_log: DataFrame,
    baseline_days: int = 28,
    min_reviews: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find days when a course had at least ``factor`` times its trailing daily review volume."""
    daily_aggs = aliased_columns(
        review_count="count(*)",
        day_sum="sum(rating_value)",
        extreme_count="count_if(rating_value <= 1 OR rating_value >= 5)",
    )
    baseline_window = (
        "OVER (PARTITION BY course_id ORDER BY day "
        f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    return (
        deduplicate_reviews(review_log, "course_id", _DAY_EXPR, _RATING_VALUE_EXPR)
        .groupBy("course_id", "day")
        .agg(*daily_aggs)
        .selectExpr(
            "course_id",
            "date_from_unix_date(day) AS review_day",
            "review_count",
            f"coalesce(sum(review_count) {baseline_window}, 0) AS prior_count",
            "day_sum / review_count AS day_average",
            f"sum(day_sum) {baseline_window} / sum(review_count) {baseline_window} AS prior_average",
            "extreme_count",
        )
        .where(f"review_count >= {min_reviews}")
        .where(f"{baseline_days} * review_count >= {factor} * prior_count")
    )


def compute_risk_signals(review_log: DataFrame) -> DataFrame:
    """Compute point-in-time features per review, using only earlier arrivals to avoid leakage."""
    reviews = deduplicate_reviews(
        review_log,
        "course_id",
        "rating",
        _DAY_EXPR,
        _RATING_VALUE_EXPR,
        f"{AUTHOR} AS author",
    )
    prior_aggs = {
        "at_course": RunningAggregate("sum", "1L", ("course_id",)),
        "course_sum": RunningAggregate("sum", "rating_value", ("course_id",)),
        "peers": RunningAggregate("sum", "1L", ("course_id", "day", "rating")),
        "by_author": RunningAggregate("sum", "1L", ("author",)),
        "by_author_at_course": RunningAggregate("sum", "1L", ("author", "course_id")),
    }
    return with_running_aggregates(
        materialize(reviews), ["record_id"], prior_aggs, inclusive=False
    ).selectExpr(
        "review_id",
        "course_id",
        "rating_value",
        "coalesce(at_course, 0) AS course_prior_count",
        "course_sum / at_course AS course_prior_average",
        "coalesce(peers, 0) AS same_day_peers",
        "nvl2(author, coalesce(by_author, 0), NULL) AS name_prior_count",
        "nvl2(author, coalesce(by_author_at_course, 0), NULL) AS name_course_count",
    )
