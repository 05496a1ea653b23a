"""Deduplication by key. Uses aggregations, so duplicates are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starledger.functions.records import IS_REVIEW
from starledger.functions.sql import aliased_columns


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, **extra_aggs: str
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key, plus any ``extra_aggs`` over its group.

    ``order_by`` must be unique within a key, except for exact duplicates. Whole rows are shuffled,
    so select the required columns first.
    """
    return _select_row_per_key("min_by", df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, **extra_aggs: str
) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key. See ``first_per_key``."""
    return _select_row_per_key("max_by", df, keys, order_by, extra_aggs)


def deduplicate_reviews(log: DataFrame, *columns: str) -> DataFrame:
    """Return ``review_id``, ``record_id`` and the given expressions for each review's first record."""
    review_records = log.where(IS_REVIEW).selectExpr("review_id", "record_id", *columns)
    return first_per_key(review_records, ["review_id"], "record_id")


def _select_row_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    extra_aggs: dict[str, str],
) -> DataFrame:
    value_cols = ", ".join(
        f"`{name}`" for name in df.columns if name not in (*keys, *extra_aggs)
    )
    agg_exprs = aliased_columns(
        _row=f"{agg_func}(struct({value_cols}), {order_by})", **extra_aggs
    )
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*keys, "_row.*", *extra_aggs)
