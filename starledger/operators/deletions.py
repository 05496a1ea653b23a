"""Detects reviews deleted at the source using complete crawls, and builds their retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starledger.functions import ratings
from starledger.functions.records import IS_COUNTABLE
from starledger.functions.sql import aliased_columns
from starledger.operators.crawls import extract_listed_ids
from starledger.operators.dedup import last_per_key
from starledger.operators.joins import lookup_join
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize

_REVIEW_KEY = ("course_id", "review_id")


def find_deleted_reviews(
    crawls: DataFrame, fetches: DataFrame, log: DataFrame
) -> DataFrame:
    """Return reviews logged before their course's latest complete crawl but missing from it.

    A crawl is complete if it found as many distinct reviews as the service reported, and every page
    reported that same count. Incomplete crawls may have skipped reviews, so they are ignored. The
    output columns are ``course_id``, ``review_id`` and the ``crawl_id`` that detected the deletion.
    """
    listed_ids = extract_listed_ids(fetches)
    agg_exprs = aliased_columns(
        found="count(DISTINCT id)", least="min(total_count)", most="max(total_count)"
    )
    complete_crawls = (
        crawls.join(listed_ids.groupBy("crawl_id").agg(*agg_exprs), "crawl_id", "left")
        .fillna(0, ["found", "least", "most"])
        .where("reported_count = found AND least = found AND most = found")
        .select("course_id", "crawl_id", "started_at")
    )
    latest_crawls = last_per_key(
        complete_crawls, ["course_id"], "struct(started_at, crawl_id)"
    )
    logged_reviews = (
        log.where(IS_COUNTABLE)
        .groupBy(*_REVIEW_KEY)
        .agg(*aliased_columns(since="min(arrived_at)"))
    )
    return (
        lookup_join(logged_reviews, latest_crawls, ["course_id"])
        .where("since < started_at")
        .join(
            listed_ids.withColumnRenamed("id", "review_id"),
            ["crawl_id", "review_id"],
            "left_anti",
        )
        .select(*_REVIEW_KEY, "crawl_id")
    )


def build_retractions(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the countable, unretracted records of ``reviews`` with their ratings negated.

    Per review and rating string, existing retractions cancel the oldest records first. Each row
    keeps the ``record_id`` of the record that it retracts, and the other columns of ``reviews``.
    """
    group_keys = (*_REVIEW_KEY, "stars")
    records = lookup_join(log.where(IS_COUNTABLE), reviews, _REVIEW_KEY)
    rated_df = materialize(records.selectExpr("*", "replace(rating, '-') AS stars"))
    retraction_counts = rated_df.groupBy(*group_keys).agg(
        *aliased_columns(undone=f"count_if({ratings.IS_RETRACTION})")
    )
    additions_df = rated_df.where(f"NOT {ratings.IS_RETRACTION}")
    numbered_df = with_running_aggregates(
        additions_df,
        ["record_id"],
        {"number": RunningAggregate("sum", "1L", group_keys)},
    )
    unretracted_df = lookup_join(numbered_df, retraction_counts, group_keys).where(
        "number > undone"
    )
    return unretracted_df.withColumn("rating", expr(ratings.NEGATED_RATING)).select(
        *records.columns
    )
