"""Changelogs that replay the statistic feeds, with a course's full statistics after each record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions.clock import RECENT_WINDOWS, epoch_day, epoch_day_to_timestamp
from starledger.functions.sql import aliased_columns
from starledger.operators import stats
from starledger.operators.running import RunningAggregate, with_running_aggregates

_RECORD_ID = "last_record_id AS record_id"


def build_lifetime_changelog(log: DataFrame) -> DataFrame:
    """Return the course's lifetime statistics after each countable record, in arrival order."""
    partition_keys = ("course_id",)
    running_aggs = {
        name: RunningAggregate("sum", name, partition_keys)
        for name in stats.MEASURE_EXPRS
    }
    running_aggs["last_review_time"] = RunningAggregate(
        "max", "last_review_time", partition_keys
    )
    running_stats = with_running_aggregates(
        stats.to_partial_stats(log), ["last_record_id"], running_aggs
    )
    return stats.finalize_stats(running_stats, [_RECORD_ID, "course_id"])


def build_recent_changelog(
    log: DataFrame, window_days: int = RECENT_WINDOWS.size_days
) -> DataFrame:
    """Return the course's recent statistics as of each countable record's event time.

    Each result is the total of the window's preceding days, pre-aggregated by course and day, plus a
    running total within the record's own day.
    """
    partition_keys = ("course_id", "day")
    partial_stats = stats.to_partial_stats(log, day=epoch_day("created"))
    preceding_totals = None
    if window_days > 1:
        window_spec = (
            "OVER (PARTITION BY course_id ORDER BY day "
            f"RANGE BETWEEN {window_days - 1} PRECEDING AND 1 PRECEDING)"
        )
        preceding_totals = (
            partial_stats.groupBy(*partition_keys)
            .agg(*aliased_columns(**stats.SUM_AGGS))
            .selectExpr(
                *partition_keys,
                *(
                    f"sum({name}) {window_spec} AS {name}"
                    for name in stats.MEASURE_EXPRS
                ),
            )
        )
    running_aggs = {
        name: RunningAggregate("sum", name, partition_keys)
        for name in stats.MEASURE_EXPRS
    }
    order_by = ["unix_micros(last_review_time)", "last_record_id"]
    return stats.finalize_stats(
        with_running_aggregates(
            partial_stats, order_by, running_aggs, opening=preceding_totals
        ),
        [_RECORD_ID, "course_id", f"{epoch_day_to_timestamp('day + 1')} AS window_end"],
    )
