"""Version tracking for reviews and courses in a log with duplicates, edits and retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions.ratings import IS_RETRACTION, RATING_WEIGHT
from starledger.functions.records import IS_COUNTABLE
from starledger.functions.sql import aliased_columns
from starledger.operators.dedup import first_per_key, last_per_key
from starledger.operators.joins import lookup_join
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.schemas import REVIEW_LOG_SCHEMA
from starledger.scratch import materialize

# Structs sort nulls first, so a version without a modification time is the oldest.
VERSION_ORDER = "struct(modified, record_id)"

REVIEW_STATES_SCHEMA = f"{REVIEW_LOG_SCHEMA}, deliveries bigint, retracted boolean"


def compute_review_states(log: DataFrame) -> DataFrame:
    """Return each review's latest version with its ``deliveries`` count and ``retracted`` flag.

    Retracted reviews are kept as tombstones so that a late duplicate can't restore them.
    """
    records = log.where(IS_COUNTABLE)
    return merge_states(
        records.selectExpr("*", "1L AS deliveries", f"{IS_RETRACTION} AS retracted")
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge review states from any partitioning of the log into one row per review."""
    return last_per_key(
        states,
        ["review_id"],
        VERSION_ORDER,
        deliveries="sum(deliveries)",
        retracted="max(retracted)",
    )


def get_active_reviews(states: DataFrame) -> DataFrame:
    """Return the current version of each review that was never retracted."""
    return states.where("NOT retracted").drop("retracted")


def get_review_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` reviews that are new or strictly newer than the ``existing`` ones.

    Both inputs must have one row per review. ``action`` is ``inserted`` or ``updated``.
    """
    existing_versions = existing.selectExpr(
        "review_id", "modified AS known_modified", "true AS is_known"
    )
    return (
        incoming.join(existing_versions, "review_id", "left")
        .where("known_modified IS NULL OR modified > known_modified")
        .selectExpr(*incoming.columns, "IF(is_known, 'updated', 'inserted') AS action")
    )


def count_duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Count duplicate records and edited or retracted reviews per course.

    A version is a distinct combination of rating, modification time and full text of one review.
    """
    review_aggs = aliased_columns(
        records="sum(copies)",
        retractions=f"sum(IF({IS_RETRACTION}, copies, 0))",
        versions="count(*)",
        given_versions=f"count_if(NOT {IS_RETRACTION})",
    )
    course_aggs = aliased_columns(
        records="sum(records)",
        review_count="count(*)",
        resent="sum(records - versions)",
        edited="count_if(given_versions > 1)",
        retracted="count_if(retractions > 0)",
        over_retracted="count_if(2 * retractions > records)",
    )
    return (
        log.where(IS_COUNTABLE)
        .groupBy("course_id", "review_id", "rating", "modified", "content")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("course_id", "review_id")
        .agg(*review_aggs)
        .groupBy("course_id")
        .agg(*course_aggs)
    )


def find_unmatched_retractions(log: DataFrame) -> DataFrame:
    """Return the retractions with no matching earlier record, which cause negative counts.

    A retraction cancels one earlier record with the same review, course and rating text that isn't
    already canceled. It is unmatched exactly when their running balance hits a new negative low.
    """
    match_keys = ("review_id", "course_id", "given")
    records = log.where(IS_COUNTABLE).selectExpr(
        "record_id", "review_id", "course_id", "rating", "replace(rating, '-') AS given"
    )
    retracted_keys = records.where(IS_RETRACTION).select(*match_keys).distinct()
    affected_records = materialize(
        lookup_join(records, retracted_keys, match_keys, "left_semi")
    )
    balances = with_running_aggregates(
        affected_records,
        ["record_id"],
        {"balance": RunningAggregate("sum", RATING_WEIGHT, match_keys)},
    )
    negative_balances = materialize(balances.where("balance < 0"))
    unmatched = first_per_key(negative_balances, [*match_keys, "balance"], "record_id")
    return unmatched.select("record_id", "review_id", "course_id", "rating")


def build_course_title_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each course's title and URL.

    A version covers consecutive records with the same title and URL, up to the next change or the
    end of the log. There are few such boundaries, and each version's start and record count are
    derived from the previous one.
    """
    partition_keys = ("course_id",)
    records = log.where("course_id IS NOT NULL AND course IS NOT NULL").select(
        "course_id", "record_id", "arrived_at", "course"
    )
    prior_record_aggs = {
        "previous": RunningAggregate(
            "max", "struct(record_id, course)", partition_keys
        ),
        "first_record": RunningAggregate(
            "min", "struct(record_id, arrived_at)", partition_keys
        ),
        "records_so_far": RunningAggregate("sum", "1L", partition_keys),
    }
    closed_versions = (
        with_running_aggregates(
            records, ["record_id"], prior_record_aggs, inclusive=False
        )
        .where("previous IS NOT NULL AND NOT previous.course <=> course")
        .selectExpr("course_id", *prior_record_aggs, "arrived_at AS valid_to")
    )
    full_log_aggs = {
        name: f"{agg.aggregate}({agg.value})" for name, agg in prior_record_aggs.items()
    }
    current_versions = records.groupBy("course_id").agg(
        *aliased_columns(**full_log_aggs)
    )
    version_ends = materialize(
        closed_versions.unionByName(current_versions, allowMissingColumns=True)
    )
    prior_version_aggs = {
        "runs_before": RunningAggregate("sum", "1L", partition_keys),
        "last_end": RunningAggregate(
            "max", "struct(records_so_far, valid_to)", partition_keys
        ),
    }
    return with_running_aggregates(
        version_ends, ["previous.record_id"], prior_version_aggs, inclusive=False
    ).selectExpr(
        "course_id",
        "int(coalesce(runs_before, 0) + 1) AS version_no",
        "previous.course.title AS course_title",
        "previous.course.url AS course_url",
        "coalesce(last_end.valid_to, first_record.arrived_at) AS valid_from",
        "valid_to",
        "records_so_far - coalesce(last_end.records_so_far, 0) AS records",
    )
