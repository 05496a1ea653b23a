"""Count the other reviews that gave a course the same rating shortly before each record arrived.

A self-join over each hour would be quadratic for popular courses. This module uses a sweep line
instead: each record increments a counter over the interval it adds to its review's presence, and a
running sum in time order gives the counter's value at each record.

A single sweep is exact only while arrival times are non-decreasing in log order. To handle
out-of-order timestamps, the log is split into non-decreasing runs. Each record then sums one sweep
over its own run and one per power-of-two block of earlier runs. The cost grows by a factor
logarithmic in the number of runs, and no record pairs are generated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from starledger.functions.clock import to_micros
from starledger.functions.sql import floor_div, aliased_columns
from starledger.operators.joins import lookup_join
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize

PEER_PERIOD = timedelta(hours=1)
MIN_PEERS = 3

ARRIVALS_SCHEMA = "record_id bigint, review_id bigint, course_id bigint, rating string, arrived_at timestamp"
ARRIVAL_COLUMNS = ("record_id", "review_id", "course_id", "rating", "arrived_at")

_GROUP_KEYS = ("course_id", "rating")
_TIME_BUCKET_KEYS = (*_GROUP_KEYS, "cell")

# A record reads the counter before incrementing it.
_SWEEP_ORDER = ("at", "record_id", "abs(step)")


def find_burst_arrivals(
    arrivals: DataFrame, period: timedelta = PEER_PERIOD, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return the ``arrivals`` with at least ``min_peers`` peers, adding ``peer_count``.

    A peer is another review with a record that has the same course and rating text, appears earlier
    in the log, and arrived within the preceding ``period`` (both bounds inclusive).
    """
    period_micros = to_micros(period)
    candidates = materialize(
        _filter_burst_candidates(arrivals, period_micros, min_peers)
    )
    intervals = materialize(_build_presence_intervals(candidates, period_micros))
    run_id_agg = RunningAggregate("sum", "int(steps_back)", _TIME_BUCKET_KEYS)
    run_intervals = materialize(
        with_running_aggregates(intervals, ["record_id"], {"run": run_id_agg})
    )
    presence_agg = RunningAggregate(
        "sum", "step", (*_TIME_BUCKET_KEYS, "level", "block")
    )
    peer_counts = (
        with_running_aggregates(
            materialize(_build_sweep_events(run_intervals)),
            _SWEEP_ORDER,
            {"present": presence_agg},
        )
        .where("step = 0")
        .groupBy("record_id")
        .agg(*aliased_columns(peer_count="sum(present) - max(int(was_present))"))
        .where(f"peer_count >= {min_peers}")
    )
    return candidates.join(peer_counts, "record_id").select(
        *arrivals.columns, "peer_count"
    )


def _filter_burst_candidates(
    arrivals: DataFrame, period_micros: int, min_peers: int
) -> DataFrame:
    """Keep arrivals that could be part of a burst, adding their time ``at`` and bucket ``cell``.

    Time buckets are one period long, so only a record's own and adjacent buckets need checking.
    """
    arrival_micros = "unix_micros(arrived_at)"
    bucketed = arrivals.selectExpr(
        "*",
        f"{arrival_micros} AS at",
        f"{floor_div(arrival_micros, period_micros)} AS cell",
    )
    adjacent_frame = "ORDER BY cell RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    dense_buckets = (
        bucketed.groupBy(*_GROUP_KEYS, "cell")
        .agg(*aliased_columns(records="count(*)"))
        .selectExpr(
            "*",
            f"sum(records) OVER (PARTITION BY course_id, rating {adjacent_frame}) AS nearby",
        )
        .where(f"nearby > {min_peers}")
    )
    return lookup_join(bucketed, dense_buckets, [*_GROUP_KEYS, "cell"], "left_semi")


def _build_presence_intervals(candidates: DataFrame, period_micros: int) -> DataFrame:
    """Compute the interval ``[enters, leaves)`` each record adds to its review, per time bucket.

    A record's interval extends to the end of its own bucket and into the next, so the part of a
    bucket not covered by the review's earlier records is always a single contiguous gap.
    """
    record_buckets = candidates.selectExpr(
        *_GROUP_KEYS,
        "review_id",
        "record_id",
        "at",
        "stack(2, cell, true, cell + 1, false) AS (cell, is_home)",
    )
    review_keys = (*_TIME_BUCKET_KEYS, "review_id")
    prior_aggs = {
        "gap_start": RunningAggregate(
            "max", f"IF(is_home, NULL, at + {period_micros + 1})", review_keys
        ),
        "gap_end": RunningAggregate("min", "IF(is_home, at, NULL)", review_keys),
        "previous": RunningAggregate("max", "struct(record_id, at)", _TIME_BUCKET_KEYS),
    }
    return with_running_aggregates(
        record_buckets, ["record_id"], prior_aggs, inclusive=False
    ).selectExpr(
        *_TIME_BUCKET_KEYS,
        "record_id",
        "at",
        "is_home",
        f"greatest(gap_start, IF(is_home, at, cell * {period_micros})) AS enters",
        f"least(gap_end, at + {period_micros + 1}) AS leaves",
        "(at < gap_start OR at >= gap_end) IS TRUE AS was_present",
        "(at < previous.at) IS TRUE AS steps_back",
    )


def _build_sweep_events(intervals: DataFrame) -> DataFrame:
    """Build sweep-line events with ``step`` 1 (interval start), -1 (interval end) or 0 (query).

    Level 0 sweeps each run separately. At higher levels, each block of runs combines the intervals
    from its first half with the queries from its second half.
    """
    max_levels = intervals.groupBy(*_TIME_BUCKET_KEYS).agg(
        *aliased_columns(top="length(trim(LEADING '0' FROM bin(max(run))))")
    )
    block_half = "IF(level = 0, NULL, (run >> (level - 1)) & 1)"
    return (
        lookup_join(intervals, max_levels, _TIME_BUCKET_KEYS)
        .selectExpr("*", "explode(sequence(0, top)) AS level")
        .selectExpr(
            *_TIME_BUCKET_KEYS,
            "level",
            "run >> level AS block",
            "record_id",
            "was_present",
            f"is_home AND {block_half} IS DISTINCT FROM 0 AS reads",
            f"enters < leaves AND {block_half} IS DISTINCT FROM 1 AS stays",
            "stack(3, at, 0L, enters, 1L, leaves, -1L) AS (at, step)",
        )
        .where("IF(step = 0, reads, stays)")
        .drop("reads", "stays")
    )
