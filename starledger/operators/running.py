"""Running totals that stay parallel when one key holds most of the rows.

A plain window sends all rows of a key to one task. Here the sort order is cut into slices of
about equal size. Each slice is first reduced to one total per key; a small window over those gives
the value that every key carries into every slice; and the slices are then scanned independently,
each starting from its carried values. The rows themselves are shuffled once and never joined.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from starledger.functions.sql import aliased_columns
from starledger.session import get_shuffle_partitions

SAMPLES_PER_SLICE = 64

_BEFORE_ALL_SLICES = -1


class RunningAggregate(NamedTuple):
    """A running ``sum``, ``max`` or ``min`` of the expression ``value`` per the columns ``per``."""

    aggregate: str
    value: str
    per: tuple[str, ...]


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add or replace one column per total, taken over the rows up to each row.

    Args:
        rows: The input. It is read more than once, so materialize it if it is costly.
        order: Ascending sort expressions, each a non-null integer.
        totals: The totals by column name.
        inclusive: Whether a row's own value counts. A total over no rows is null.
        opening: Values that precede all rows, with the totals' key columns and names.
    """
    values = {name: expr(total.value) for name, total in totals.items()}
    slices = get_shuffle_partitions(rows.sparkSession)
    sliced = _with_slice(rows, order, slices).withColumns(
        {**values, "_is_row": lit(True)}
    )
    earlier = sliced
    if opening is not None:
        opening = opening.withColumn("_slice", lit(_BEFORE_ALL_SLICES))
        earlier = sliced.unionByName(opening, allowMissingColumns=True)

    seeded = sliced
    for keys in dict.fromkeys(total.per for total in totals.values()):
        of_keys = {name: total for name, total in totals.items() if total.per == keys}
        seeded = seeded.unionByName(
            _aggregate_preceding_slices(earlier, keys, of_keys),
            allowMissingColumns=True,
        )

    frame = (
        f"ORDER BY _is_row NULLS FIRST, {', '.join(order)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
    )
    scans = {
        name: expr(
            f"{how}({name}) OVER (PARTITION BY {', '.join(['_slice', *keys])} {frame})"
        )
        for name, (how, _, keys) in totals.items()
    }
    scanned = seeded.repartitionById(slices, "_slice").withColumns(scans)
    return scanned.where("_is_row").drop("_slice", "_is_row")


def _aggregate_preceding_slices(
    sliced: DataFrame, keys: Sequence[str], totals: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Per key and slice, the totals over all earlier slices."""
    merges = {name: f"{total.aggregate}({name})" for name, total in totals.items()}
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    before = f"OVER ({partition} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(*aliased_columns(**merges))
        .selectExpr(
            *keys,
            "_slice",
            *(f"{how} {before} AS {name}" for name, how in merges.items()),
        )
        .where(" OR ".join(f"{name} IS NOT NULL" for name in totals))
    )


def _with_slice(rows: DataFrame, order: Sequence[str], slices: int) -> DataFrame:
    """Add ``_slice``, the number of slice bounds that come before a row in ``order``.

    It is a binary search with one column per step, which stays inside generated code.
    """
    bounds = _estimate_slice_bounds(rows, order, slices)
    position = f"struct({', '.join(f'bigint({expression})' for expression in order)})"
    # As one constant, thousands of bounds add nothing to the size of the plan.
    layout = ", ".join(f"col{place + 1}: bigint" for place in range(len(order)))
    table = [
        {f"col{place}": value for place, value in enumerate(bound, 1)}
        for bound in bounds
    ]
    steps = [f"from_json('{json.dumps(table)}', 'array<struct<{layout}>>') AS _bounds"]
    found = "0"
    for power in reversed(range(len(bounds).bit_length())):
        passed = f"get(_bounds, {found} + {2**power - 1}) < {position}"
        steps.append(f"{found} + IF({passed}, {2**power}, 0) AS _step{power}")
        found = f"_step{power}"
    return rows.selectExpr("*", *steps).selectExpr(*rows.columns, f"{found} AS _slice")


def _estimate_slice_bounds(
    rows: DataFrame, order: Sequence[str], slices: int
) -> list[tuple[int, ...]]:
    """Positions that cut ``order`` into about equal slices. Any bounds give the same totals.

    A quantile sketch finds them in one pass. It can't order by several expressions, so those take a
    sample, whose size depends on the number of slices and not of rows.
    """
    if len(order) == 1:
        shares = [cut / slices for cut in range(slices)]
        quantiles = percentile_approx(
            expr(order[0]), shares, SAMPLES_PER_SLICE * slices
        )
        return [(bound,) for bound in rows.select(quantiles).first()[0] or []][1:]
    fraction = min(1.0, SAMPLES_PER_SLICE * slices / max(rows.count(), 1))
    sample = sorted(rows.selectExpr(*order).sample(fraction, seed=0).collect())
    return (
        [sample[len(sample) * cut // slices] for cut in range(1, slices)]
        if sample
        else []
    )
