"""Rating statistics grouped by caller-supplied key and event-time expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame

from starledger.functions.clock import RECENT_WINDOWS, HoppingWindows
from starledger.functions.records import IS_COUNTABLE
from starledger.functions.sql import as_column, aliased_columns
from starledger.operators import stats
from starledger.operators.timing import with_event_time
from starledger.operators.windows import APPLICABLE_FEEDS_EXPR


def aggregate_stats_by_key(
    review_log: DataFrame,
    now: datetime,
    key: Column | str = "string(course_id)",
    time: Column | str = "created",
    windows: HoppingWindows = RECENT_WINDOWS,
) -> DataFrame:
    """Compute lifetime and recent stats and ``last_event_time`` per ``feed`` and ``group_key``.

    ``key`` and ``time`` may reference any input column. Records with a null key are skipped. Null
    or pre-epoch timestamps use the fallback in ``with_event_time``, which also considers the
    timestamps of non-countable records.
    """
    keyed_records = review_log.select(
        "record_id",
        "source_partition",
        "rating",
        as_column(key).alias("group_key"),
        as_column(time).alias("own_time"),
        *aliased_columns(is_countable=IS_COUNTABLE),
    )
    measure_aggs = {name: f"sum({expr})" for name, expr in stats.MEASURE_EXPRS.items()}
    *count_cols, sum_col = stats.MEASURE_EXPRS
    return (
        with_event_time(keyed_records, now, "own_time")
        .where("is_countable AND group_key IS NOT NULL")
        .groupBy(
            "group_key",
            *aliased_columns(is_recent=windows.is_current("event_time", now)),
        )
        .agg(*aliased_columns(**measure_aggs, last_event_time="max(event_time)"))
        .selectExpr("*", f"explode({APPLICABLE_FEEDS_EXPR}) AS feed")
        .groupBy("feed", "group_key")
        .agg(*aliased_columns(**stats.SUM_AGGS, last_event_time="max(last_event_time)"))
        .selectExpr("*", f"{stats.AVERAGE_EXPR} AS average_rating")
        .select(
            "feed",
            "group_key",
            "average_rating",
            *count_cols,
            "last_event_time",
            sum_col,
        )
    )
