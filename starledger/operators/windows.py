"""Statistics over hopping windows of ``created``, for all windows or only the current one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from starledger.functions.clock import (
    RECENT_WINDOWS,
    RETENTION,
    HoppingWindows,
    epoch_day,
    timestamp_literal,
    epoch_day_to_timestamp,
    add_duration,
)
from starledger.functions.sql import floor_div, aliased_columns
from starledger.operators import stats
from starledger.schemas import LIFETIME_FEED, RECENT_FEED
from starledger.session import get_shuffle_partitions

# The feeds a record contributes to: always lifetime, plus recent if ``is_recent``.
APPLICABLE_FEEDS_EXPR = (
    f"slice(array('{LIFETIME_FEED}', '{RECENT_FEED}'), 1, IF(is_recent, 2, 1))"
)


def filter_fresh_reviews(
    log: DataFrame,
    now: datetime,
    windows: HoppingWindows = RECENT_WINDOWS,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Keep records no older than one window, adding ``in_current_window`` and ``unexpired`` flags.

    Future-dated records are kept, and ratings aren't validated.
    """
    return log.where(f"created >= {timestamp_literal(now - windows.size)}").selectExpr(
        "*",
        f"{windows.is_current('created', now)} AS in_current_window",
        f"created >= {timestamp_literal(now - retention)} AS unexpired",
    )


def compute_recent_stats(
    log: DataFrame, now: datetime, windows: HoppingWindows = RECENT_WINDOWS
) -> DataFrame:
    """Compute each active course's statistics for the current window.

    Only one window is needed, so this uses a range filter at the scan with no window expansion.
    """
    return stats.compute_lifetime_stats(log.where(windows.is_current("created", now)))


def compute_feed_stats(
    log: DataFrame, now: datetime, windows: HoppingWindows = RECENT_WINDOWS
) -> DataFrame:
    """Compute lifetime and recent feed statistics in one pass over a batch or streaming log."""
    partial_stats = stats.to_partial_stats(
        log, is_recent=windows.is_current("created", now)
    )
    if not log.isStreaming:
        partial_stats = stats.merge_by_title(partial_stats, "is_recent")
    return finalize_feed_stats(partial_stats)


def finalize_feed_stats(partial_stats: DataFrame) -> DataFrame:
    """Compute lifetime and recent statistics from partial stats with an ``is_recent`` flag."""
    merged = stats.merge(
        partial_stats.selectExpr("*", f"explode({APPLICABLE_FEEDS_EXPR}) AS feed"),
        "feed",
    )
    return stats.finalize_stats(merged, ["feed", "course_id"])


def aggregate_window_partials(
    log: DataFrame, windows: HoppingWindows = RECENT_WINDOWS, open_at: str = "created"
) -> DataFrame:
    """Aggregate the log into partial stats by course and ``window_start``.

    A record contributes to the windows that contain its ``created`` and end after ``open_at``,
    which must not be before ``created``.

    Spark's ``window`` would duplicate every record once per window. Instead, records with the same
    first and last window are merged into a pane (Li et al., "No Pane, No Gain", 2005). Partial
    stats are computed only where a pane enters or leaves, then forward-filled to the next such
    boundary. A course's pane count is bounded by the date range, regardless of its record count.
    """
    size, step = windows.size_days, windows.step_days
    max_span = (size - 1) // step * step
    may_have_short_panes = open_at != "created" or size % step > 0
    first_start = f"({floor_div(f'{epoch_day(open_at)} - {size}', step)} + 1) * {step}"
    last_start = _last_window_start("created", step)
    pane_span = (
        f"{last_start} - {first_start}" if may_have_short_panes else f"{max_span}L"
    )
    partial_stats = stats.to_partial_stats(
        log, last_start=last_start, stay=pane_span
    ).where("stay >= 0")
    panes = stats.merge_by_title(partial_stats, "last_start", "stay").drop("last_start")
    boundary_stats = _aggregate_at_pane_boundaries(
        panes, step, max_span, may_have_short_panes
    )
    return boundary_stats.selectExpr(
        "*", f"explode(sequence(day, next_change - {step}, {step})) AS start_day"
    ).selectExpr(
        *stats.PARTIAL_STATS_COLUMNS,
        f"{epoch_day_to_timestamp('start_day')} AS window_start",
    )


def _last_window_start(time_expr: str, step: int) -> str:
    """Return SQL for the epoch day on which the last window containing ``time_expr`` starts."""
    return f"{floor_div(epoch_day(time_expr), step)} * {step}"


def _aggregate_at_pane_boundaries(
    panes: DataFrame, step: int, max_span: int, may_have_short_panes: bool
) -> DataFrame:
    """Aggregate each non-empty window that starts on a ``day`` when a pane enters or leaves.

    A pane's last window is derived from its latest record, and its first starts ``stay`` days
    earlier. Both are computed after the shuffle to reduce the amount of data shuffled.

    Counts are running totals of entering and leaving panes. The latest time is a running maximum,
    as the newest pane leaves last. The rating sum and the last record can't be subtracted exactly,
    so they come from a window frame over the panes that cover the full ``max_span``. The few
    shorter panes, such as late arrivals, are collected into arrays and included until they expire.
    """
    count_exprs = {
        name: name for name in stats.MEASURE_EXPRS if name != "sum_rating"
    } | {"panes": "1"}
    is_full_pane_start = f"day = first_start AND last_start = day + {max_span}"
    is_short_pane_start = f"day = first_start AND last_start < day + {max_span}"
    last_record = "struct(last_record_id, course_title)"
    daily_aggs = aliased_columns(
        **{
            name: f"sum(IF(day = first_start, {expr}, -{expr}))"
            for name, expr in count_exprs.items()
        },
        newest="max(last_review_time)",
        rated=f"sum(IF({is_full_pane_start}, sum_rating, 0))",
        last=f"max(IF({is_full_pane_start}, {last_record}, NULL))",
        brief=f"collect_list(IF({is_short_pane_start}, struct(last_start, sum_rating, {last_record} AS last), NULL))",
    )
    daily_deltas = (
        panes.repartition(get_shuffle_partitions(panes.sparkSession), "course_id")
        .selectExpr(
            "*", f"{_last_window_start('last_review_time', step)} AS last_start"
        )
        .selectExpr("*", "last_start - stay AS first_start")
        .selectExpr("*", f"explode(array(first_start, last_start + {step})) AS day")
        .groupBy("course_id", "day")
        .agg(*daily_aggs)
    )

    window_spec = "PARTITION BY course_id ORDER BY day"
    frame = f"OVER ({window_spec} RANGE {max_span} PRECEDING)"
    short_panes = f"flatten(collect_list(IF(size(brief) > 0, brief, NULL)) {frame})"
    window_aggs = aliased_columns(
        **{name: f"sum({name}) OVER ({window_spec})" for name in count_exprs},
        last_review_time=f"max(newest) OVER ({window_spec})",
        next_change=f"lead(day) OVER ({window_spec})",
        rated=f"sum(rated) {frame}",
        last=f"max(last) {frame}",
        staying=f"filter({short_panes}, pane -> pane.last_start >= day)",
    )
    partial_stats = daily_deltas.select("course_id", "day", *window_aggs).where(
        "panes > 0"
    )
    if not may_have_short_panes:
        # The short-pane arrays are unused, so Spark prunes them from the aggregation and window.
        return partial_stats.selectExpr("*", "rated AS sum_rating", "last.*")
    return partial_stats.selectExpr(
        "*",
        "aggregate(staying.sum_rating, rated, (total, part) -> total + part) AS sum_rating",
        "inline(array(greatest(last, array_max(staying.last))))",
    )


def finalize_window_stats(
    partial_stats: DataFrame,
    windows: HoppingWindows = RECENT_WINDOWS,
    trailing: Sequence[str] = (),
) -> DataFrame:
    """Convert per-window partial stats to statistics with ``window_start`` and ``window_end``."""
    leading = [
        "course_id",
        "window_start",
        f"{add_duration('window_start', windows.size)} AS window_end",
    ]
    return stats.finalize_stats(partial_stats, leading, trailing)


def compute_hopping_stats(
    log: DataFrame, windows: HoppingWindows = RECENT_WINDOWS
) -> DataFrame:
    """Compute each course's statistics for every window that contains any of its records."""
    return finalize_window_stats(aggregate_window_partials(log, windows), windows)


def filter_current_window(
    window_stats: DataFrame, now: datetime, windows: HoppingWindows = RECENT_WINDOWS
) -> DataFrame:
    """Filter per-window statistics to the current window and drop the window bounds."""
    _, end = windows.current(now)
    current_stats = window_stats.where(f"window_end = {timestamp_literal(end)}")
    return current_stats.drop("window_start", "window_end")
