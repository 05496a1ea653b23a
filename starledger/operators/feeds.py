"""Transformations for the statistic feeds and the serving tables that they update."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starledger.functions.ratings import RATINGS_BY_STAR_COLUMN
from starledger.operators import stats
from starledger.operators.dedup import last_per_key
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.schemas import FEEDS, LIFETIME_FEED, RECENT_FEED, STATISTIC_COLUMNS
from starledger.scratch import materialize

FEED_KEY = ("feed", "course_id")
COURSE_KEY = "CAST(course_id AS STRING) AS course_key"
IS_KNOWN_FEED = f"feed IN ('{LIFETIME_FEED}', '{RECENT_FEED}')"

AVERAGE_TOLERANCE = 0.000001

# Spark sorts NaN above infinity, so this excludes both.
_AVERAGE_IS_FINITE = "abs(average_rating) < double('inf')"


def union_feeds(lifetime_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Union both serving tables, adding a ``feed`` column to identify the source."""
    return lifetime_df.selectExpr(f"'{LIFETIME_FEED}' AS feed", "*").unionByName(
        recent_df.selectExpr(f"'{RECENT_FEED}' AS feed", "*")
    )


def to_feed_messages(statistics: DataFrame, update_id: int) -> DataFrame:
    """Convert full statistic rows to feed messages, keyed by the course id as a string."""
    return statistics.selectExpr(
        COURSE_KEY,
        f"{update_id}L AS update_id",
        "current_timestamp() AS published_at",
        "*",
    )


def get_latest_messages(
    messages: DataFrame, feeds: Collection[str] = FEEDS
) -> DataFrame:
    """Return the latest message per course in each of ``feeds``. Non-finite averages become null."""
    filtered_df = messages.where(col("feed").isin(*feeds))
    projected_df = filtered_df.select("feed", *STATISTIC_COLUMNS, "update_id")
    finite_average = expr(f"IF({_AVERAGE_IS_FINITE}, average_rating, NULL)")
    return last_per_key(projected_df, FEED_KEY, "update_id").withColumn(
        "average_rating", finite_average
    )


def refresh_served_stats(served_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Merge the recent statistics in ``current_df`` into ``served_df``, adding an ``action`` column.

    A course without current reviews is ``cleared``: its counts are reset to 0, while its title and
    last review time are preserved.
    """
    cleared_exprs = {
        "course_title": "served.course_title",
        "average_rating": "NULL",
        "last_review_time": "served.last_review_time",
        **dict.fromkeys(stats.MEASURE_EXPRS, "0"),
    }
    stat_exprs = [
        f"IF(is_active, fresh.{name}, {cleared_exprs[name]}) AS {name}"
        for name in STATISTIC_COLUMNS
        if name != "course_id"
    ]
    action_expr = (
        "IF(is_active, IF(is_served, 'updated', 'inserted'), 'cleared') AS action"
    )
    return (
        current_df.selectExpr("*", "true AS is_active")
        .alias("fresh")
        .join(
            served_df.selectExpr("*", "true AS is_served").alias("served"),
            "course_id",
            "full",
        )
        .selectExpr("course_id", action_expr, *stat_exprs)
    )


def compute_serving_lag(messages: DataFrame, served_df: DataFrame) -> DataFrame:
    """Report, per feed and course, whether the served row is in sync with the latest message."""
    latest_messages = last_per_key(
        _select_distinct_totals(messages), FEED_KEY, "update_id", messages="count(*)"
    )
    served_totals = served_df.selectExpr(
        *FEED_KEY, "count_reviews AS served_count", "sum_rating AS served_sum"
    )
    status_expr = """
        CASE
            WHEN served_count IS NULL THEN 'not_served'
            WHEN update_id IS NULL THEN 'no_message'
            WHEN served_count = count_reviews AND served_sum = sum_rating THEN 'in_step'
            ELSE 'stale'
        END
    """
    return latest_messages.join(served_totals, list(FEED_KEY), "full").selectExpr(
        *FEED_KEY,
        "coalesce(messages, 0) AS messages",
        "served_count",
        "count_reviews AS feed_count",
        f"{status_expr} AS status",
    )


def compute_message_deltas(messages: DataFrame, served_df: DataFrame) -> DataFrame:
    """Return the delta each message applies to its course's row, starting from ``served_df``."""
    state_template = "struct({position} AS position, count_reviews, sum_rating)"
    initial_state = state_template.format(position="CAST(NULL AS BIGINT)")
    previous_state = RunningAggregate(
        "max", state_template.format(position="update_id"), FEED_KEY
    )
    return with_running_aggregates(
        materialize(_select_distinct_totals(messages)),
        ["update_id"],
        {"previous": previous_state},
        inclusive=False,
        opening=served_df.selectExpr(*FEED_KEY, f"{initial_state} AS previous"),
    ).selectExpr(
        "update_id",
        *FEED_KEY,
        "IF(previous IS NULL, 'insert', 'update') AS action",
        "count_reviews - coalesce(previous.count_reviews, 0) AS count_change",
        "sum_rating - coalesce(previous.sum_rating, 0) AS sum_change",
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return distinct invalid or stale messages, listing their failed rules in ``problems``."""
    rules = {
        "negative_count": f"least(count_reviews, {', '.join(RATINGS_BY_STAR_COLUMN)}) < 0",
        "stars_exceed_count": f"0BD + {' + '.join(RATINGS_BY_STAR_COLUMN)} > count_reviews",
        "average_not_finite": f"NOT {_AVERAGE_IS_FINITE}",
        "average_mismatch": (
            f"{_AVERAGE_IS_FINITE} AND abs(average_rating - {stats.AVERAGE_EXPR}) > {AVERAGE_TOLERANCE}"
        ),
        "time_went_back": "last_review_time < latest_time",
    }
    violation_exprs = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in rules.items()
    )
    latest_time = RunningAggregate("max", "last_review_time", FEED_KEY)
    return (
        with_running_aggregates(
            materialize(messages.distinct()),
            ["update_id"],
            {"latest_time": latest_time},
        )
        .selectExpr(
            *messages.columns, f"array_compact(array({violation_exprs})) AS problems"
        )
        .where("size(problems) > 0")
    )


def _select_distinct_totals(messages: DataFrame) -> DataFrame:
    filtered_df = messages.where(IS_KNOWN_FEED)
    return filtered_df.select(
        *FEED_KEY, "update_id", "count_reviews", "sum_rating"
    ).distinct()
