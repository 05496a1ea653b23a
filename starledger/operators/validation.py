"""Validation of the typed log, used to exclude invalid ratings and dates from the statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from starledger.functions.clock import EPOCH_SQL, add_duration
from starledger.functions.ratings import IS_SIGNED_NUMBER
from starledger.functions.records import IS_COMPLETE

MAX_CLOCK_SKEW = timedelta(hours=1)


def with_reject_reason(
    log: DataFrame, max_clock_skew: timedelta = MAX_CLOCK_SKEW
) -> DataFrame:
    """Add ``reason``: the first check that a record fails, or null if it passes them all.

    ``max_clock_skew`` is how much later than ``arrived_at`` a record's ``created`` may be.
    """
    reason = f"""
        CASE
            WHEN review_id IS NULL THEN 'empty'
            WHEN NOT ({IS_COMPLETE}) THEN 'missing_field'
            WHEN NOT {IS_SIGNED_NUMBER} THEN 'bad_rating'
            WHEN created < {EPOCH_SQL} THEN 'before_epoch'
            WHEN created > {add_duration("arrived_at", max_clock_skew)} THEN 'future'
        END
    """
    return log.selectExpr("*", f"{reason} AS reason")
