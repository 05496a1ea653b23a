"""Stored tables maintained incrementally, one named load at a time.

Loads are idempotent, and each reads and writes only the affected keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.clock import to_micros, utc_date
from starledger.functions.records import IS_REVIEW, NESTED_REVIEW_COLUMNS
from starledger.operators import (
    deletions,
    feeds,
    moderation,
    pages,
    stats,
    versions,
    windows,
)
from starledger.operators.dedup import last_per_key
from starledger.schemas import REVIEW_SCHEMA, REVIEW_LOG_SCHEMA, STATISTIC_SCHEMA
from starledger.scratch import working_tables
from starledger.sources.stored import LoadLog, StoredTable


class LifetimeTable:
    """Lifetime statistics, updated incrementally without rereading earlier records."""

    def __init__(
        self, spark: SparkSession, path: str, initial_stats: DataFrame | None = None
    ) -> None:
        """Open the table at ``path``, seeding it with ``initial_stats`` if it is new."""
        self._table = StoredTable(spark, path, STATISTIC_SCHEMA, ["course_id"])
        if initial_stats is not None:
            self._table.initialize(initial_stats)

    def add(self, load_id: str, log: DataFrame) -> None:
        """Merge in new records, which must have arrived after those of all earlier loads."""
        self._table.upsert(
            load_id,
            stats.merge_into_saved_stats(
                self._table.read(), stats.aggregate_partial_stats(log)
            ),
        )

    def read(self) -> DataFrame:
        """Return one row of statistics per course."""
        return self._table.read()


class DailyTable:
    """Statistics per course and UTC day of ``created``. Loads may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{stats.PARTIAL_STATS_SCHEMA}, review_day date"
        self._table = StoredTable(spark, path, schema, ["course_id", "review_day"])

    def add(self, load_id: str, log: DataFrame) -> None:
        """Upsert statistics for the days in this load, leaving other days unchanged."""
        new_partials = stats.aggregate_partial_stats(
            log, review_day=utc_date("created")
        )
        merged = self._table.merged(
            new_partials, lambda df: stats.merge(df, "review_day")
        )
        self._table.upsert(load_id, merged)

    def read(self) -> DataFrame:
        """Return one row of statistics per course and ``review_day``."""
        return stats.finalize_stats(self._table.read(), ["course_id", "review_day"])


class CurrentReviews:
    """The current version of every review. Loads may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, versions.REVIEW_STATES_SCHEMA, ["review_id"]
        )

    def add(self, load_id: str, log: DataFrame) -> None:
        """Upsert new and edited reviews, and permanently tombstone retracted ones."""
        merged = self._table.merged(
            versions.compute_review_states(log), versions.merge_states
        )
        self._table.upsert(load_id, merged)

    def read(self) -> DataFrame:
        """Return the latest record and ``deliveries`` count of each non-retracted review."""
        return versions.get_active_reviews(self._table.read())


class KnownReviews:
    """Full reviews by id, upserted from recrawled pages. ``action`` records a row's last change."""

    def __init__(
        self, spark: SparkSession, path: str, log: DataFrame | None = None
    ) -> None:
        """Open the table at ``path``, seeding a new one with the latest versions in ``log``."""
        self._table = StoredTable(
            spark, path, f"{REVIEW_SCHEMA}, action string", ["review_id"]
        )
        if log is not None:
            latest = last_per_key(
                log.where(IS_REVIEW), ["review_id"], versions.VERSION_ORDER
            )
            initial_reviews = latest.selectExpr("*", "'kept' AS action")
            self._table.initialize(initial_reviews.selectExpr(*self.read().columns))

    def merge_pages(self, load_id: str, fetches: DataFrame) -> None:
        """Upsert the crawled reviews that are new or newer than the stored version."""
        accepted = pages.validate_results(pages.good_pages(fetches)).where(
            pages.IS_ACCEPTED
        )
        latest = last_per_key(
            accepted, ["review_id"], "struct(modified, fetch_id, position)"
        )
        crawled_reviews = latest.selectExpr(*NESTED_REVIEW_COLUMNS)
        self._table.upsert(
            load_id, versions.get_review_upserts(self.read(), crawled_reviews)
        )

    def read(self) -> DataFrame:
        """Return one row per review."""
        return self._table.read()


class RecentTable:
    """Serving table for recent statistics, fully refreshed so inactive courses don't go stale."""

    def __init__(
        self, spark: SparkSession, path: str, initial_stats: DataFrame | None = None
    ) -> None:
        """Open the table at ``path``, seeding it with ``initial_stats`` if it is new."""
        self._table = StoredTable(
            spark, path, f"{STATISTIC_SCHEMA}, action string", ["course_id"]
        )
        if initial_stats is not None:
            self._table.initialize(initial_stats)

    def refresh(self, log: DataFrame, now: datetime) -> None:
        """Recompute every course's statistics for the current window as of ``now``."""
        refreshed_stats = feeds.refresh_served_stats(
            self.read().drop("action"), windows.compute_recent_stats(log, now)
        )
        self._table.replace(f"at-{to_micros(now)}", refreshed_stats)

    def read(self) -> DataFrame:
        """Return one row of statistics per course, with the ``action`` of the last refresh."""
        return self._table.read()


class CorrectionFeed:
    """Feed of compensating records that remove reviews judged fraudulent from the statistics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._feed = LoadLog(spark, path, f"{REVIEW_LOG_SCHEMA}, reversal int")

    def update(self, log: DataFrame, verdicts: DataFrame) -> None:
        """Append the corrections required by ``verdicts`` that haven't been emitted yet."""
        pending_corrections = moderation.get_pending_corrections(
            log, verdicts, self.read()
        )
        self._feed.append(self._feed.next_load(), pending_corrections)

    def read(self) -> DataFrame:
        """Return all corrections emitted so far."""
        return self._feed.read()


class DeletionFeed:
    """Feed of compensating records that remove deleted reviews from the statistics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._feed = LoadLog(spark, path, f"{REVIEW_LOG_SCHEMA}, crawl_id bigint")

    def update(self, crawls: DataFrame, fetches: DataFrame, log: DataFrame) -> None:
        """Append retractions for deletions detected by the crawls, skipping any already emitted."""
        with working_tables(log.sparkSession):
            retractions = deletions.build_retractions(
                log, deletions.find_deleted_reviews(crawls, fetches, log)
            )
            pending_retractions = retractions.join(
                self.read(), "record_id", "left_anti"
            )
            self._feed.append(self._feed.next_load(), pending_retractions)

    def read(self) -> DataFrame:
        """Return all retractions, each with its crawl and the id of the record it reverses."""
        return self._feed.read()
