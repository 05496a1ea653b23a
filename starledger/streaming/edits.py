"""Retract the old rating and add the new one for each edit, so each review is counted once.

The version a record would replace is a running maximum per review, seeded from stored state. It is
computed in slices to avoid skew, so even a heavily edited review is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.records import IS_REVIEW, LOG_POSITION
from starledger.functions.sql import aliased_columns
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize
from starledger.sources.stored import LoadLog
from starledger.streaming.job import Job
from starledger.streaming.steps import Step, each_step

CORRECTIONS_SCHEMA = (
    "record_id bigint, kind string, review_id bigint, course_id bigint, rating string"
)

# Versions are ordered by modification time, with ties going to the earliest arrival.
_VERSION_EXPR = "struct(modified, ~record_id AS precedence, course_id, rating)"
_LATEST_VERSION_SCHEMA = """review_id bigint,
    version struct<modified: timestamp, precedence: bigint, course_id: bigint, rating: string>"""


def start_edit_corrections(log: DataFrame, path: str, job: Job) -> StreamingQuery:
    """Append a stream's signed rating corrections to the feed at ``path``, exactly once."""
    spark, stage = log.sparkSession, "edits"
    feed = LoadLog(spark, path, CORRECTIONS_SCHEMA)
    state = job.state_table(spark, stage, _LATEST_VERSION_SCHEMA, ["review_id"])

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        updates_df = materialize(
            _find_superseding_versions(
                batch_df, state.matching(batch_df.select("review_id"))
            )
        )
        feed.append(step.load, _build_corrections(updates_df))
        latest_df = updates_df.groupBy("review_id").agg(
            *aliased_columns(version="max(version)")
        )
        state.upsert(step.load, latest_df)

    job.claim(spark, path)
    versions = log.where(f"{IS_REVIEW} AND modified IS NOT NULL")
    versions = versions.selectExpr(
        *LOG_POSITION, "review_id", f"{_VERSION_EXPR} AS version"
    )
    return each_step(job, stage, versions, state, process_batch)


def _find_superseding_versions(versions: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return records newer than all prior versions of their review, with the one ``replaced``."""
    return with_running_aggregates(
        versions,
        ["record_id"],
        {"replaced": RunningAggregate("max", "version", ("review_id",))},
        inclusive=False,
        opening=state_df.withColumnRenamed("version", "replaced"),
    ).where("replaced IS NULL OR version.modified > replaced.modified")


def _build_corrections(updates_df: DataFrame) -> DataFrame:
    """Build an ``add`` row per new version and a ``retract`` row for any version it replaces."""
    stack_expr = """stack(2,
        'add', version.course_id, version.rating,
        'retract', replaced.course_id, '-' || replaced.rating) AS (kind, course_id, rating)"""
    corrections_df = updates_df.selectExpr("record_id", "review_id", stack_expr).where(
        "rating IS NOT NULL"
    )
    return corrections_df.select(
        "record_id", "kind", "review_id", "course_id", "rating"
    )
