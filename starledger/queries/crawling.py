"""Queries for crawling the review service and parsing its pages into reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.records import FLAT_REVIEW_COLUMNS
from starledger.operators import crawls, pages
from starledger.plans import crawl
from starledger.plans.ingest import PageIngest, get_page_rejections
from starledger.plans.maintained import DeletionFeed, KnownReviews
from starledger.plans.splitting import write_partitioned
from starledger.queries import REPORT_TIME, create_job
from starledger.session import new_run_folder
from starledger.sources.service import HttpService, RecordedService, ReviewService
from starledger.sources.tables import read_table, stream_table
from starledger.streaming.job import await_queries
from starledger.streaming.records import start_ingest

SERVICE_URL_SETTING = "spark.starledger.service.url"


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the page requests for every crawl, last page first."""
    return crawls.plan_page_requests(read_table(spark, data_dir, "crawls"))


def fetch_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every planned page from the recorded responses and return each page's status."""
    service = RecordedService(read_table(spark, data_dir, "api_fetches"))
    run_dir = new_run_folder(spark, "fetch")
    return crawl.fetch_pages(page_plan(spark, data_dir), service, run_dir).select(
        "crawl_id",
        "page_no",
        "course_id",
        "attempts",
        "status",
        "fetch_id",
        "result_count",
    )


def crawl_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe and fetch the courses listed in ``crawls``, and report on each crawl.

    The service URL comes from ``spark.starledger.service.url``. If it is unset, this is a dry
    run that performs the same steps against the recorded responses.
    """
    url = spark.conf.get(SERVICE_URL_SETTING, None)
    service: ReviewService = (
        HttpService(url)
        if url
        else RecordedService(read_table(spark, data_dir, "api_fetches"))
    )
    run_dir = new_run_folder(spark, "crawl")
    return crawl.crawl(read_table(spark, data_dir, "crawls"), service, run_dir)


def resume_crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that still need to be fetched, in fetch order."""
    fetches = read_table(spark, data_dir, "api_fetches")
    return crawls.plan_remaining_requests(
        read_table(spark, data_dir, "crawls"), fetches
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawl's distinct review count with the count reported by the service."""
    fetches = read_table(spark, data_dir, "api_fetches")
    return crawls.check_crawl_completeness(
        read_table(spark, data_dir, "crawls"), fetches
    )


def recrawl_priorities(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Rank active courses by the number of new reviews expected from a recrawl."""
    log = read_table(spark, data_dir, "reviews")
    return crawls.compute_recrawl_priorities(
        read_table(spark, data_dir, "crawls"), log, now
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch failures, retries and response bytes per day."""
    return crawls.summarize_fetch_health(read_table(spark, data_dir, "api_fetches"))


def replay_order_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-order reviews in each crawl's replay and measure their maximum lateness."""
    return crawls.measure_replay_order_violations(
        read_table(spark, data_dir, "api_fetches")
    )


def page_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome, total count, pagination links and result count."""
    return pages.with_envelope(read_table(spark, data_dir, "api_fetches")).select(
        "fetch_id", "outcome", "total_count", "next_url", "previous_url", "result_count"
    )


def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the service's responses to detect schema drift."""
    return pages.profile_field_types(read_table(spark, data_dir, "api_fetches"))


def quarantine_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the results that can't be parsed as reviews for repair, and return them."""
    rejected = get_page_rejections(read_table(spark, data_dir, "api_fetches"))
    return write_partitioned(rejected, new_run_folder(spark, "page-quarantine"))


def ingest_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetched pages and return the resulting review log."""
    ingest = PageIngest(spark, new_run_folder(spark, "ingest"))
    ingest.run(read_table(spark, data_dir, "api_fetches"))
    return ingest.reviews.read().selectExpr("crawl_id", "seq", *FLAT_REVIEW_COLUMNS)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as a stream and return the review log, keeping each review's own title."""
    job, run_dir = create_job(spark, "stream-ingest")
    ingest = PageIngest(spark, run_dir, title_field="title")
    await_queries(
        start_ingest(stream_table(spark, data_dir, "api_fetches"), ingest, job)
    )
    return ingest.reviews.read().selectExpr(
        "fetch_id", "position", *FLAT_REVIEW_COLUMNS
    )


def merge_recrawled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched reviews into the known reviews table and return its contents."""
    log = read_table(spark, data_dir, "reviews")
    table = KnownReviews(spark, new_run_folder(spark, "known-reviews"), log)
    table.merge_pages("pages", read_table(spark, data_dir, "api_fetches"))
    return table.read().select(
        "review_id", "action", "course_id", "rating", "created", "modified"
    )


def retract_deleted_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract reviews missing from a complete crawl and count retractions per review and rating."""
    feed = DeletionFeed(spark, new_run_folder(spark, "deletions"))
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("crawls", "api_fetches", "reviews")
    )
    feed.update(*inputs)
    retraction_counts = (
        feed.read().groupBy("course_id", "review_id", "rating", "crawl_id").count()
    )
    return retraction_counts.withColumnRenamed("count", "retractions")
