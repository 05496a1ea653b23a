"""Event time assignment and metrics for late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from starledger.functions.clock import (
    EPOCH_SQL,
    RECENT_WINDOWS,
    epoch_day,
    timestamp_literal,
)
from starledger.functions.records import HAS_PLAUSIBLE_TIME
from starledger.functions.sql import as_column, aliased_columns
from starledger.operators.running import RunningAggregate, with_running_aggregates

GRACE_DAYS = (0, 1, 7, 30, 90)

_PARTITION_KEYS = ("source_partition",)


def with_event_time(
    log: DataFrame, now: datetime, time_col: Column | str = "created"
) -> DataFrame:
    """Add ``event_time`` and its ``origin`` to every record of a batch or streaming log.

    Event time comes from ``time_col`` unless that is null or before the epoch. The origin is then
    the column name, or ``rule`` for a ``Column``. Invalid times fall back to the last valid time in
    the same source partition (``previous``), or to ``now`` if there is none yet (``clock``). A
    stream can't access earlier rows, so its fallback is always ``now``.
    """
    is_valid = f"_time >= {EPOCH_SQL}"
    origin_name = time_col if isinstance(time_col, str) else "rule"
    valid_time = f"IF({is_valid}, struct(record_id, _time AS time), NULL)"
    with_raw_time = log.withColumn("_time", as_column(time_col))
    if log.isStreaming:
        with_last_valid = with_raw_time.selectExpr("*", f"{valid_time} AS last_sound")
    else:
        with_last_valid = with_running_aggregates(
            with_raw_time,
            ["record_id"],
            {"last_sound": RunningAggregate("max", valid_time, _PARTITION_KEYS)},
        )
    return with_last_valid.selectExpr(
        *log.columns,
        f"coalesce(last_sound.time, {timestamp_literal(now)}) AS event_time",
        f"IF({is_valid}, '{origin_name}', IF(last_sound IS NULL, 'clock', 'previous')) AS origin",
    )


def count_dropped_window_updates(
    log: DataFrame,
    grace_days: Sequence[int] = GRACE_DAYS,
    window_days: int = RECENT_WINDOWS.size_days,
) -> DataFrame:
    """Count the updates to daily hopping windows that each grace period would drop as late.

    A window closes once the maximum ``created`` seen in the record's source partition has passed
    the window end plus the grace period. Only a record's lag behind that time in whole days
    matters, so all grace periods are computed from one histogram.
    """
    record_days = log.where(HAS_PLAUSIBLE_TIME).selectExpr(
        "record_id", "source_partition", f"{epoch_day('created')} AS day"
    )
    histogram = (
        with_running_aggregates(
            record_days,
            ["record_id"],
            {"stream_day": RunningAggregate("max", "day", _PARTITION_KEYS)},
        )
        .groupBy(*aliased_columns(days_behind="stream_day - day"))
        .agg(*aliased_columns(records="count(*)"))
    )
    # An empty bin keeps every grace period in the report, even when the log is empty.
    empty_bin = log.sparkSession.sql("SELECT 0 AS days_behind, 0L AS records")
    aggs = aliased_columns(
        records="sum(records)",
        partly_lost=f"sum(IF(closed > 0 AND closed < {window_days}, records, 0))",
        fully_lost=f"sum(IF(closed = {window_days}, records, 0))",
        updates_lost="sum(closed * records)",
    )
    return (
        histogram.unionByName(empty_bin)
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, grace_days))})) AS grace_days"
        )
        .selectExpr(
            "*",
            f"least(greatest(days_behind - grace_days, 0), {window_days}) AS closed",
        )
        .groupBy("grace_days")
        .agg(*aggs)
    )
