"""Streaming statistics driven by arrival time: hopping windows, current window and daily totals.

Spark's windowed aggregation would update 91 state rows per record, and it determines lateness
from a watermark, which depends on how the input is batched. These jobs pre-aggregate each batch by
day and evaluate each record against its own ``arrived_at``. They store partial aggregates in a
state table and publish before updating it, so they emit the same messages after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.clock import (
    RECENT_WINDOWS,
    HoppingWindows,
    epoch_day,
    timestamp_literal,
    epoch_day_to_timestamp,
    utc_date,
)
from starledger.functions.records import RATING_RECORD_COLUMNS
from starledger.functions.sql import aliased_columns
from starledger.operators import stats
from starledger.operators.dedup import last_per_key
from starledger.operators.feeds import COURSE_KEY
from starledger.operators.joins import lookup_join
from starledger.operators.windows import (
    finalize_window_stats,
    aggregate_window_partials,
)
from starledger.schemas import RECENT_FEED, STATISTIC_SCHEMA
from starledger.scratch import materialize
from starledger.sources.feed import StatsFeed
from starledger.sources.stored import StoredTable
from starledger.streaming.job import Job
from starledger.streaming.steps import Step, each_step

WINDOW_FEED = "window-stats"

# Columns that each job's messages include in addition to the statistics.
WINDOW_COLUMNS = "window_start timestamp, window_end timestamp, last_record_id bigint"
RECENT_COLUMNS = "window_end timestamp"

DAILY_MESSAGES_SCHEMA = (
    f"course_key string, publish_day date, {STATISTIC_SCHEMA}, last_record_id bigint"
)

_DAY_KEY = ["course_id", "publish_day"]
_DAILY_AGGREGATES_SCHEMA = f"{stats.PARTIAL_STATS_SCHEMA}, day int"


def start_hopping_stats(
    log: DataFrame, feed: StatsFeed, job: Job, windows: HoppingWindows = RECENT_WINDOWS
) -> StreamingQuery:
    """Publish statistics for every hopping window that a batch updates.

    A record counts only in windows that are open when it arrives, and is skipped if it was created
    after its arrival time. Closed windows are evicted from state. If a late record falls in an
    evicted window, the window is restored from its last message, so input may come in any order.
    """
    stage = "hopping"
    schema = f"{stats.PARTIAL_STATS_SCHEMA}, window_start timestamp"
    state = job.state_table(
        log.sparkSession, stage, schema, ["course_id", "window_start"]
    )

    def merge_by_window(partials: DataFrame) -> DataFrame:
        return stats.merge(partials, "window_start")

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        new_partials = aggregate_window_partials(
            batch_df.where("created <= arrived_at"), windows, open_at="arrived_at"
        )
        if step.steps_back:
            new_partials = materialize(new_partials)
            min_start = timestamp_literal(step.earliest - windows.size)
            max_start = timestamp_literal(step.settled_before - windows.size)
            evicted_df = feed.before(stage, step.number).where(
                f"window_start BETWEEN {min_start} AND {max_start}"
            )
            restored_df = last_per_key(
                evicted_df.join(new_partials, state.key, "semi"), state.key, "update_id"
            )
            new_partials = merge_by_window(
                new_partials.unionByName(restored_df.select(*new_partials.columns))
            )
        window_stats = finalize_window_stats(
            state.merged(new_partials, merge_by_window), windows, ["last_record_id"]
        )
        feed.publish(stage, step.number, _add_feed_column(window_stats, WINDOW_FEED))
        published_df = feed.published(stage, step.number).selectExpr(
            *stats.PARTIAL_STATS_COLUMNS, "window_start"
        )
        is_closed = f"window_start <= {timestamp_literal(step.settled - windows.size)}"
        state.upsert(step.load, published_df, forget=is_closed)

    job.claim(log.sparkSession, feed.messages.path)
    return each_step(
        job,
        stage,
        log.selectExpr(*RATING_RECORD_COLUMNS),
        state,
        process_batch,
        any_order=True,
    )


def start_recent_stats(
    log: DataFrame,
    feed: StatsFeed,
    job: Job,
    window_days: int = RECENT_WINDOWS.size_days,
) -> StreamingQuery:
    """Publish a course's current-window statistics when a record created in that window arrives.

    The window covers ``window_days`` days, ending with the record's arrival day. An inactive course
    keeps its last message. The state holds one partial aggregate per course and day until no
    current window can include that day. The stream fails if a late record's window has already
    been partly evicted.
    """
    stage = "recent"
    state = job.state_table(
        log.sparkSession, stage, _DAILY_AGGREGATES_SCHEMA, ["course_id", "day"]
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        if step.steps_back and step.earliest.date() < step.settled_before.date():
            raise step.too_late()
        panes = materialize(_aggregate_arrival_panes(batch_df, window_days))
        current_stats = _compute_current_statistics(
            panes, state.matching(panes.select("course_id")), window_days
        )
        feed.publish(stage, step.number, _add_feed_column(current_stats, RECENT_FEED))
        updated_partials = state.merged(
            stats.merge(panes, "day"), lambda df: stats.merge(df, "day")
        )
        is_expired = (
            f"day <= {epoch_day(timestamp_literal(step.settled))} - {window_days}"
        )
        state.upsert(step.load, updated_partials, forget=is_expired)

    job.claim(log.sparkSession, feed.messages.path)
    return each_step(
        job, stage, log.selectExpr(*RATING_RECORD_COLUMNS), state, process_batch
    )


def get_daily_feed_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the lifetime feed table at ``path``, coalesced to one message per course and day."""
    return StoredTable(spark, path, DAILY_MESSAGES_SCHEMA, _DAY_KEY, history=False)


def start_daily_changelog(
    log: DataFrame, feed: StoredTable, job: Job
) -> StreamingQuery:
    """Upsert lifetime statistics per updated course and UTC arrival day into ``feed``.

    ``feed`` is a table from ``get_daily_feed_table``. A batch replaces the messages for the days it
    affects and for all later days. These messages are the job's only state, so input may come in
    any order and be arbitrarily late.
    """

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        new_partials = materialize(
            stats.aggregate_partial_stats(batch_df, publish_day=utc_date("arrived_at"))
        )
        feed.upsert(
            step.load,
            _recompute_daily_messages(
                new_partials, feed.matching(new_partials.select("course_id"))
            ),
        )

    job.claim(log.sparkSession, feed.path)
    return each_step(
        job,
        "daily",
        log.selectExpr(*RATING_RECORD_COLUMNS),
        feed,
        process_batch,
        any_order=True,
    )


def _aggregate_arrival_panes(batch_df: DataFrame, window_days: int) -> DataFrame:
    """Aggregate records that trigger an update by course, creation ``day`` and ``window_day``.

    Records that don't trigger an update stay as separate rows, because each counts toward a
    message only if it precedes the record that triggers that message.
    """
    created_day = epoch_day("created")
    arrival_day = epoch_day("arrived_at")
    triggers_update = f"{arrival_day} - {created_day} BETWEEN 0 AND {window_days - 1}"
    group_keys = {
        "day": created_day,
        "window_day": f"IF({triggers_update}, {arrival_day}, NULL)",
        "silent_record": f"IF({triggers_update}, NULL, record_id)",
    }
    return stats.merge_by_title(
        stats.to_partial_stats(batch_df, **group_keys), *group_keys
    )


def _compute_current_statistics(
    panes: DataFrame, state_df: DataFrame, window_days: int
) -> DataFrame:
    """Compute each course's window statistics as of its last triggering record in ``panes``."""
    latest_aggs = aliased_columns(
        head="max(last_record_id)", last_day="max_by(window_day, last_record_id)"
    )
    latest_triggers = (
        panes.where("window_day IS NOT NULL").groupBy("course_id").agg(*latest_aggs)
    )
    daily_partials = lookup_join(
        panes.unionByName(state_df, allowMissingColumns=True),
        latest_triggers,
        ["course_id"],
    )
    in_window = f"last_day - day BETWEEN 0 AND {window_days - 1}"
    window_partials = daily_partials.where(
        f"(silent_record IS NULL OR silent_record < head) AND {in_window}"
    )
    leading_columns = [
        "course_id",
        f"{epoch_day_to_timestamp('last_day + 1')} AS window_end",
    ]
    return stats.finalize_stats(
        stats.merge(window_partials, "last_day"), leading_columns
    )


def _recompute_daily_messages(
    new_partials: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Recompute each course's messages, starting from its earliest day in ``new_partials``.

    A day's message is the latest one published up to that day plus the running total of
    ``new_partials``. Each course's window partition is bounded by the number of calendar days.
    """
    running_window = "OVER (PARTITION BY course_id ORDER BY publish_day)"
    running_totals = ", ".join(
        f"{agg_expr} {running_window} AS {name}"
        for name, agg_expr in stats.MERGE_AGGS.items()
    )
    message_struct = f"struct(publish_day, struct({', '.join(stats.MERGE_AGGS)}) AS tally) AS message"
    partials = (
        new_partials.join(
            published_df.selectExpr(*_DAY_KEY, message_struct), _DAY_KEY, "full"
        )
        .selectExpr(
            *_DAY_KEY,
            f"struct({running_totals}) AS added",
            f"max(message) {running_window} AS message",
        )
        .where("added.last_record_id IS NOT NULL")
        .selectExpr(*_DAY_KEY, "inline(array_compact(array(added, message.tally)))")
    )
    leading_columns = [COURSE_KEY, "publish_day", "course_id"]
    return stats.finalize_stats(
        stats.merge(partials, "publish_day"), leading_columns, ["last_record_id"]
    )


def _add_feed_column(stats_df: DataFrame, feed_name: str) -> DataFrame:
    return stats_df.selectExpr(f"'{feed_name}' AS feed", "*")
