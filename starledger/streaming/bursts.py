"""Streaming jobs that detect same-rating bursts per course and track heavy-hitter courses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.clock import timestamp_literal
from starledger.functions.records import IS_REVIEW
from starledger.operators import peers, sketches
from starledger.sources.stored import LoadLog, StoredTable, format_load_name
from starledger.streaming.job import Job
from starledger.streaming.steps import Step, each_step

SUSPECT_RECORDS_SCHEMA = f"{peers.ARRIVALS_SCHEMA}, peer_count bigint"


def start_burst_screening(
    log: DataFrame,
    suspects: LoadLog,
    job: Job,
    lookback: timedelta = peers.PEER_PERIOD,
    min_peers: int = peers.MIN_PEERS,
) -> StreamingQuery:
    """Append records to ``suspects`` when several recent reviews share their course and rating.

    State holds the arrivals within the ``lookback`` window, which can still match the next batch.
    If arrival time regresses beyond the job's allowed lateness, some peers have already been
    evicted and the query fails.
    """
    stage = "bursts"
    state = job.state_table(
        log.sparkSession, stage, peers.ARRIVALS_SCHEMA, ["record_id"]
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        if step.steps_back:
            raise step.too_late()
        new_df = batch_df.select(*peers.ARRIVAL_COLUMNS)
        previous_df = state.matching(new_df.select("course_id", "rating"))
        arrivals_df = new_df.selectExpr("*", "true AS is_new").unionByName(
            previous_df, True
        )
        bursts_df = peers.find_burst_arrivals(arrivals_df, lookback, min_peers)
        suspects.append(step.load, bursts_df.where("is_new").drop("is_new"))
        state.upsert(
            step.load,
            new_df,
            forget=f"arrived_at < {timestamp_literal(step.settled - lookback)}",
        )

    job.claim(log.sparkSession, suspects.path)
    reviews = log.where(IS_REVIEW).select(*peers.ARRIVAL_COLUMNS, "source_partition")
    return each_step(job, stage, reviews, state, process_batch)


def start_heavy_hitter_summary(
    log: DataFrame, summary: StoredTable, job: Job
) -> StreamingQuery:
    """Maintain the fixed-size summary queried by ``sketches.get_heavy_hitter_courses``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = sketches.update_heavy_hitter_summary(summary.read(), batch_df)
        summary.replace(format_load_name(batch_id), updated_df)

    job.claim(log.sparkSession, summary.path)
    return job.each_batch("busiest", log.select("course_id"), process_batch)
