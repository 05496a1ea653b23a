"""End-to-end batch pipeline from fetched pages to both serving tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starledger.functions.clock import RECENT_WINDOWS, epoch_day, epoch_day_to_timestamp
from starledger.operators import stats
from starledger.operators.feeds import to_feed_messages
from starledger.operators.screening import IS_VALID, ScreeningRule, screen
from starledger.operators.windows import finalize_feed_stats
from starledger.plans.ingest import INGESTED_REVIEWS_SCHEMA, PageIngest
from starledger.sources.serving import ServingTables
from starledger.sources.stored import LoadLog


def backfill(
    fetches: DataFrame,
    output_dir: str,
    serving_tables: ServingTables,
    now: datetime,
    rule: ScreeningRule = screen,
) -> None:
    """Ingest and screen new pages under ``output_dir``, then upsert the valid reviews' statistics.

    Every stage skips its completed loads, and the last one writes full statistics, so rerunning
    after a failure at any point never double-counts. Each load is aggregated to daily partial stats
    once, so later runs don't reread its records.
    """
    spark = fetches.sparkSession
    ingest = PageIngest(spark, output_dir)
    ingest.run(fetches)

    screened_log = LoadLog(
        spark,
        f"{output_dir}/screened",
        f"{INGESTED_REVIEWS_SCHEMA}, route string",
        ["route"],
    )
    daily_stats_log = LoadLog(
        spark, f"{output_dir}/days", f"{stats.PARTIAL_STATS_SCHEMA}, day int"
    )
    for load_id in sorted(set(ingest.reviews.loads()) - set(daily_stats_log.loads())):
        screened_log.append(load_id, rule(ingest.reviews.read(load_id)))
        valid_reviews = screened_log.read(load_id).where(IS_VALID)
        daily_stats_log.append(
            load_id,
            stats.aggregate_partial_stats(valid_reviews, day=epoch_day("created")),
        )

    is_recent = RECENT_WINDOWS.is_current(epoch_day_to_timestamp("day"), now)
    feed_stats = finalize_feed_stats(
        daily_stats_log.read().selectExpr("*", f"{is_recent} AS is_recent")
    )
    serving_tables.upsert(
        to_feed_messages(feed_stats, update_id=len(daily_stats_log.loads()))
    )
