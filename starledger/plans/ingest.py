"""Ingest each fetched page once into a typed review log, ordered oldest first within each crawl."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starledger.functions.records import NESTED_REVIEW_COLUMNS
from starledger.functions.sql import aliased_columns
from starledger.operators import pages
from starledger.operators.joins import lookup_join
from starledger.operators.pages import IS_ACCEPTED, IS_FIRST_IN_PAGE, PAGE_KEY
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.schemas import REVIEW_LOG_SCHEMA
from starledger.scratch import materialize, working_tables
from starledger.sources.stored import LoadLog
from starledger.sources.tables import OutOfOrderError

SOURCE_PARTITIONS = 3

INGESTED_REVIEWS_SCHEMA = (
    f"{REVIEW_LOG_SCHEMA}, crawl_id bigint, seq bigint, fetch_id bigint, position int"
)
REJECTED_RESULTS_SCHEMA = (
    "fetch_id bigint, position int, reason string, review_id bigint, raw_json string"
)
INGESTED_PAGES_SCHEMA = "crawl_id bigint, page_no int, fetch_id bigint, accepted bigint"


def filter_rejected_results(results: DataFrame) -> DataFrame:
    """Return the results that failed validation, projected to the quarantine schema."""
    rejected = results.where(f"NOT ({IS_ACCEPTED})")
    return rejected.selectExpr(
        "fetch_id", "position", "reason", "review_id", "raw_json"
    )


def get_page_rejections(fetches: DataFrame) -> DataFrame:
    """Return rejects from each page's first successful response, without storing accepted text."""

    def validate_and_prune(successful_fetches: DataFrame) -> DataFrame:
        results = pages.validate_results(successful_fetches, keep_empty=True)
        # Keep a row for responses with no rejects, or a later response would count as the first.
        retained = results.where(f"NOT ({IS_ACCEPTED}) OR {IS_FIRST_IN_PAGE}")
        return retained.select(
            *PAGE_KEY, "fetch_id", "position", "reason", "review_id", "raw_json"
        )

    return filter_rejected_results(
        pages.good_pages(fetches, validate_and_prune).where("position IS NOT NULL")
    )


class PageIngest:
    """Page ingestion job that writes three outputs under ``output_dir``.

    ``reviews`` is a review log that every other job can read. It also stores each record's lineage:
    its crawl, sequence number ``seq`` in that crawl, fetch and position. ``quarantine`` holds the
    rejected results, and ``taken_pages`` records which response was ingested for each page.

    A load first records its pages and then writes their results. If a run is interrupted in
    between, the next run completes the load from the same responses.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, title_field: str = "content"
    ) -> None:
        self.reviews = LoadLog(spark, f"{output_dir}/reviews", INGESTED_REVIEWS_SCHEMA)
        self.quarantine = LoadLog(
            spark, f"{output_dir}/quarantine", REJECTED_RESULTS_SCHEMA
        )
        self.taken_pages = LoadLog(spark, f"{output_dir}/pages", INGESTED_PAGES_SCHEMA)
        self._title_field = title_field

    def run(
        self, fetches: DataFrame, course_ids: Collection[int] | None = None
    ) -> None:
        """Ingest the pages in ``fetches`` that aren't in the log, optionally filtered by course.

        Raises:
            OutOfOrderError: If a successful response predates the one ingested for its page.
        """
        with working_tables(fetches.sparkSession):
            self._finish_stopped_load(fetches)
            if course_ids is not None:
                fetches = fetches.where(col("course_id").isin(list(course_ids)))
            self._take_new_pages(fetches)

    def _finish_stopped_load(self, fetches: DataFrame) -> None:
        started_loads = self.taken_pages.loads()
        if not started_loads or started_loads[-1] in self.reviews.loads():
            return
        load_id = started_loads[-1]
        recorded_pages = self.taken_pages.read(load_id)
        if not recorded_pages.join(fetches, "fetch_id", "left_anti").isEmpty():
            raise ValueError(
                f"Load {load_id} stopped halfway, and needs the replies that it had."
            )
        responses = fetches.join(recorded_pages, "fetch_id", "left_semi")
        self._write_results(load_id, self._checked(responses))

    def _take_new_pages(self, fetches: DataFrame) -> None:
        parallelism = fetches.sparkSession.sparkContext.defaultParallelism
        if fetches.rdd.getNumPartitions() < parallelism:
            # Response bodies compress well, so even a small file is a lot of parsing for one task.
            fetches = fetches.repartition(parallelism, "fetch_id")
        if self.taken_pages.loads():
            fetches = self._not_taken(fetches)
        results = self._checked(fetches)
        if results.isEmpty():
            return
        load_id = self.taken_pages.next_load()
        page_aggs = aliased_columns(accepted=f"count_if({IS_ACCEPTED})")
        self.taken_pages.append(
            load_id, results.groupBy(*PAGE_KEY, "fetch_id").agg(*page_aggs)
        )
        self._write_results(load_id, results)

    def _not_taken(self, fetches: DataFrame) -> DataFrame:
        """Return responses for pages not yet ingested, joining only their crawls' history."""
        ingested_pages = _filter_to_matching_crawls(self.taken_pages.read(), fetches)
        ingested_pages = materialize(
            ingested_pages.selectExpr(*PAGE_KEY, "fetch_id AS taken_id")
        )
        joined = lookup_join(fetches, ingested_pages, PAGE_KEY, "left")
        if not pages.get_successful_fetches(
            joined.where("fetch_id < taken_id")
        ).isEmpty():
            raise OutOfOrderError(
                "A good reply came after a later one for its page had been ingested."
            )
        return joined.where("taken_id IS NULL")

    def _checked(self, fetches: DataFrame) -> DataFrame:
        successful_fetches = pages.get_successful_fetches(fetches)
        results = pages.validate_results(
            successful_fetches, self._title_field, keep_empty=True
        )
        return pages.keep_first_response_per_page(results, IS_FIRST_IN_PAGE)

    def _write_results(self, load_id: str, results: DataFrame) -> None:
        results = results.where("position IS NOT NULL")
        self.quarantine.append(load_id, filter_rejected_results(results))

        prior_pages = self.taken_pages.before(load_id)
        offsets = prior_pages.selectExpr(
            "bigint(NULL) AS crawl_id", "bigint(NULL) AS seq", "accepted AS record_id"
        )
        if load_id != self.taken_pages.loads()[0]:
            same_crawl_pages = _filter_to_matching_crawls(
                prior_pages, self.taken_pages.read(load_id)
            )
            offsets = offsets.union(
                same_crawl_pages.selectExpr("crawl_id", "accepted", "NULL")
            )
        sequence_aggs = {
            "seq": RunningAggregate("sum", "1L", ("crawl_id",)),
            "record_id": RunningAggregate("sum", "1L", ()),
        }
        numbered = with_running_aggregates(
            results.where(IS_ACCEPTED),
            pages.REPLAY_ORDER,
            sequence_aggs,
            opening=offsets,
        )
        records = numbered.selectExpr(
            "record_id",
            f"int(record_id % {SOURCE_PARTITIONS}) AS source_partition",
            "current_timestamp() AS arrived_at",
            *NESTED_REVIEW_COLUMNS,
            "crawl_id",
            "seq",
            "fetch_id",
            "position",
        )
        self.reviews.append(load_id, records)


def _filter_to_matching_crawls(history: DataFrame, batch: DataFrame) -> DataFrame:
    return history.join(
        materialize(batch.select("crawl_id").distinct()), "crawl_id", "left_semi"
    )
