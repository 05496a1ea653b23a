"""Course statistics: count, sum, average and star histogram, net of retractions.

Every statistic is built from *partial stats*, which hold its mergeable parts: the counts, the sum,
the maximum ``created``, and the title and id of the last record. Merging the partial stats of any
partitioning of the log gives those of the whole log, which lets windows, incremental loads and
streams share one definition and pre-aggregate popular courses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starledger.functions import ratings
from starledger.functions.clock import EPOCH_SQL, utc_month
from starledger.functions.records import IS_COUNTABLE
from starledger.functions.sql import aliased_columns
from starledger.schemas import STATISTIC_COLUMNS, STATISTIC_TYPES

# One record's contribution to each additive measure.
MEASURE_EXPRS = {
    "count_reviews": ratings.RATING_WEIGHT,
    **{name: ratings.star_weight(name) for name in ratings.RATINGS_BY_STAR_COLUMN},
    "sum_rating": ratings.RATING_VALUE,
}
SUM_AGGS = {name: f"sum({name})" for name in MEASURE_EXPRS}
AVERAGE_EXPR = "try_divide(sum_rating, count_reviews)"

PARTIAL_STATS_COLUMNS = (
    "course_id",
    "course_title",
    *MEASURE_EXPRS,
    "last_review_time",
    "last_record_id",
)
PARTIAL_STATS_SCHEMA = ", ".join(
    f"{name} {STATISTIC_TYPES.get(name, 'bigint')}" for name in PARTIAL_STATS_COLUMNS
)

_NUMERIC_MERGE_AGGS = {
    **SUM_AGGS,
    "last_review_time": "max(last_review_time)",
    "last_record_id": "max(last_record_id)",
}
MERGE_AGGS = {
    "course_title": "max_by(course_title, last_record_id)",
    **_NUMERIC_MERGE_AGGS,
}


def to_partial_stats(log: DataFrame, **keys: str) -> DataFrame:
    """Map each countable record to a partial stats row, adding the ``keys`` expressions."""
    return log.where(IS_COUNTABLE).select(
        *aliased_columns(
            **keys,
            course_id="course_id",
            course_title="course.title",
            **MEASURE_EXPRS,
            last_review_time="created",
            last_record_id="record_id",
        )
    )


def merge_by_title(partial_stats: DataFrame, *keys: str) -> DataFrame:
    """Merge partial stats by course, title and ``keys``.

    Grouping by title keeps every aggregation buffer fixed-width, so Spark uses hash aggregation
    instead of sort aggregation. Use this before ``merge`` on large batch inputs.
    """
    return partial_stats.groupBy("course_id", "course_title", *keys).agg(
        *aliased_columns(**_NUMERIC_MERGE_AGGS)
    )


def merge(partial_stats: DataFrame, *keys: str) -> DataFrame:
    """Merge partial stats into one row per course and ``keys``."""
    return partial_stats.groupBy("course_id", *keys).agg(*aliased_columns(**MERGE_AGGS))


def aggregate_partial_stats(log: DataFrame, **keys: str) -> DataFrame:
    """Aggregate a batch or streaming log into partial stats by course and ``keys`` expressions."""
    partial_stats = to_partial_stats(log, **keys)
    # A stream in update mode allows only one aggregation.
    return merge(
        partial_stats if log.isStreaming else merge_by_title(partial_stats, *keys),
        *keys,
    )


def finalize_stats(
    partial_stats: DataFrame,
    leading: Sequence[str] = ("course_id",),
    trailing: Sequence[str] = (),
) -> DataFrame:
    """Select the final statistics columns between the ``leading`` and ``trailing`` expressions.

    The average is null when the count is 0, and ``last_review_time`` is never before the epoch.
    """
    derived_exprs = {
        "average_rating": f"{AVERAGE_EXPR} AS average_rating",
        "last_review_time": f"greatest(last_review_time, {EPOCH_SQL}) AS last_review_time",
    }
    stat_exprs = [
        derived_exprs.get(name, name)
        for name in STATISTIC_COLUMNS
        if name != "course_id"
    ]
    return partial_stats.selectExpr(*leading, *stat_exprs, *trailing)


def compute_lifetime_stats(log: DataFrame) -> DataFrame:
    """Compute each course's statistics over all its countable records, including duplicates."""
    return finalize_stats(aggregate_partial_stats(log))


def merge_into_saved_stats(
    saved_stats: DataFrame, partial_stats: DataFrame
) -> DataFrame:
    """Add ``partial_stats`` to ``saved_stats`` and return statistics for the affected courses."""
    summed_measures = {
        name: f"fresh.{name} + coalesce(saved.{name}, 0)" for name in MEASURE_EXPRS
    }
    latest_time = f"greatest(fresh.last_review_time, coalesce(saved.last_review_time, {EPOCH_SQL}))"
    return (
        partial_stats.alias("fresh")
        .join(saved_stats.alias("saved"), "course_id", "left")
        .select(
            "course_id",
            "fresh.course_title",
            *aliased_columns(**summed_measures, last_review_time=latest_time),
        )
        .selectExpr("*", f"{AVERAGE_EXPR} AS average_rating")
        .selectExpr(*STATISTIC_COLUMNS)
    )


def compute_stats_rollup(log: DataFrame) -> DataFrame:
    """Compute totals by course and month of ``created``, with subtotals and a grand total.

    The cube runs on pre-aggregated totals to avoid expanding the log across four grouping sets.
    """
    grain = "element_at(array('course_month', 'course', 'month', 'all'), int(grouping_id()) + 1)"
    return (
        to_partial_stats(log, review_month=utc_month("created"))
        .groupBy("course_id", "review_month")
        .agg(*aliased_columns(**SUM_AGGS))
        .cube("course_id", "review_month")
        .agg(*aliased_columns(grain=grain, **SUM_AGGS))
        .selectExpr(
            "grain",
            "course_id",
            "review_month",
            f"{AVERAGE_EXPR} AS average_rating",
            *MEASURE_EXPRS,
        )
    )
