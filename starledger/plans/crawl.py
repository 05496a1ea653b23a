"""Fetch the pages of multiple crawls from a review service, retrying failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import crawls as planning
from starledger.operators import pages
from starledger.schemas import FETCHES_SCHEMA
from starledger.scratch import materialize, working_tables
from starledger.sources.service import ReviewService
from starledger.sources.stored import LoadLog

RESPONSES_SCHEMA = (
    f"{FETCHES_SCHEMA}, outcome string, total_count bigint, result_count int"
)
ABANDONED_PAGES_SCHEMA = (
    "crawl_id bigint, page_no int, course_id bigint, attempts bigint, last_status int"
)


def open_response_log(spark: SparkSession, output_dir: str) -> LoadLog:
    """Open the log of responses used by crawls in ``output_dir``, which the ingest jobs read."""
    return LoadLog(spark, f"{output_dir}/replies", RESPONSES_SCHEMA)


def open_abandoned_page_log(spark: SparkSession, output_dir: str) -> LoadLog:
    """Open the log of pages still pending at the end of each run, stored as one load per run."""
    return LoadLog(spark, f"{output_dir}/given_up", ABANDONED_PAGES_SCHEMA)


def fetch_pages(plan: DataFrame, service: ReviewService, output_dir: str) -> DataFrame:
    """Request each planned page until it succeeds, and return every page's progress.

    Each pass requests all pending pages and persists the responses. Pages with no response, an
    error status or an unparseable body are retried in the next pass, and are abandoned only once
    the service returns no more responses. The response log is the job's only state, so a restart
    requests only the pending pages.
    """
    response_log = open_response_log(plan.sparkSession, output_dir)
    initial_progress = planning.get_page_progress(plan, response_log.read())
    progress = materialize(
        initial_progress.selectExpr("*", "attempts AS earlier_attempts")
    )
    resumed_plan = progress.select(*plan.columns, "earlier_attempts")
    while _fetch_and_store_responses(
        progress.where("fetch_id IS NULL"), service, response_log
    ):
        progress = materialize(
            planning.get_page_progress(resumed_plan, response_log.read())
        )

    abandoned_log = open_abandoned_page_log(plan.sparkSession, output_dir)
    pending_pages = progress.where("fetch_id IS NULL").selectExpr(
        *abandoned_log.read().columns
    )
    abandoned_log.append(abandoned_log.next_load(), pending_pages)
    return progress.selectExpr(
        "*", "IF(fetch_id IS NULL, 'failed', 'fetched') AS status"
    )


def crawl(crawls: DataFrame, service: ReviewService, output_dir: str) -> DataFrame:
    """Probe each course's review count, fetch all its pages, and summarize each crawl.

    ``crawls`` has ``crawl_id``, ``course_id`` and ``page_size``. A crawl's ``status`` is
    ``unreachable`` if no probe succeeded, otherwise ``complete`` or ``partial``.
    """
    probes = fetch_pages(
        planning.plan_probe_requests(crawls), service, f"{output_dir}/probes"
    )
    reported_counts = probes.selectExpr(
        "crawl_id", "try_cast(total_count AS INT) AS reported_count"
    )
    crawls_with_counts = crawls.select("crawl_id", "course_id", "page_size").join(
        reported_counts, "crawl_id"
    )
    progress = fetch_pages(
        planning.plan_page_requests(crawls_with_counts), service, output_dir
    )
    return planning.summarize_crawls(crawls_with_counts, progress)


def _fetch_and_store_responses(
    requests: DataFrame, service: ReviewService, response_log: LoadLog
) -> bool:
    """Fetch and store responses through each page's first success; return whether any were saved."""
    with working_tables(requests.sparkSession):
        # Materialize first so that downstream steps and their retries never resend a request.
        responses = materialize(
            pages.with_envelope(service.reply(requests)).drop(
                "next_url", "previous_url", "results"
            )
        )
        if responses.isEmpty():
            return False
        return response_log.append(
            response_log.next_load(), planning.take_through_first_success(responses)
        )
