"""Plans a crawl's page requests and audits the responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starledger.functions.clock import (
    RECENT_WINDOWS,
    HoppingWindows,
    timestamp_literal,
    to_micros,
    millis_between,
    utc_date,
    in_time_range,
)
from starledger.functions.records import IS_REVIEW
from starledger.functions.sql import aliased_columns
from starledger.operators import pages
from starledger.operators.joins import lookup_join
from starledger.operators.pages import IS_SUCCESSFUL, PAGE_KEY
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize
from starledger.session import get_shuffle_partitions

PAGE_SIZE = 50

# Large crawls are planned in chunks of this many pages to distribute the work across tasks.
PAGES_PER_CHUNK = 10_000

_REQUEST_PATH = (
    "format_string('/courses/%d/reviews?page=%d&page_size=%d', course_id, {}, {})"
)


def plan_probe_requests(crawls: DataFrame) -> DataFrame:
    """Return one minimal request per crawl to fetch the course's review count."""
    return crawls.selectExpr(
        "crawl_id",
        "1 AS page_no",
        "course_id",
        f"{_REQUEST_PATH.format(1, 1)} AS request_path",
    )


def plan_page_requests(crawls: DataFrame) -> DataFrame:
    """Return each crawl's page requests. ``step`` starts at the last page (the oldest reviews)."""
    last_page_expr = "int((bigint(reported_count) + page_size - 1) div page_size)"
    chunk_end_expr = f"int(least(stretch + {PAGES_PER_CHUNK - 1}L, last_page))"
    return (
        crawls.where("reported_count > 0 AND page_size > 0")
        .selectExpr("*", f"{last_page_expr} AS last_page")
        .selectExpr(
            "*", f"explode(sequence(1, last_page, {PAGES_PER_CHUNK})) AS stretch"
        )
        .repartition(get_shuffle_partitions(crawls.sparkSession), "crawl_id", "stretch")
        .selectExpr("*", f"explode(sequence(stretch, {chunk_end_expr})) AS page_no")
        .selectExpr(
            *PAGE_KEY,
            "course_id",
            "last_page - page_no + 1 AS step",
            "least(page_size, reported_count - (page_no - 1) * page_size) AS expected_results",
            f"{_REQUEST_PATH.format('page_no', 'page_size')} AS request_path",
        )
    )


def get_page_progress(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each planned page with its ``attempts``, last response and first successful response.

    ``responses`` are fetches with parsed envelopes. ``fetch_id`` is null while a page is pending.
    """
    successful_id = f"IF({IS_SUCCESSFUL}, fetch_id, NULL)"
    agg_exprs = aliased_columns(
        attempts="count(*)",
        last_fetch_id="max(fetch_id)",
        last_status="max_by(http_status, fetch_id)",
        last_tried_at="max_by(fetched_at, fetch_id)",
        total_count=f"min_by(total_count, {successful_id})",
        result_count=f"min_by(result_count, {successful_id})",
        fetch_id=f"min({successful_id})",
    )
    page_attempts = responses.groupBy(*PAGE_KEY).agg(*agg_exprs)
    return plan.join(page_attempts, list(PAGE_KEY), "left").fillna(0, "attempts")


def take_through_first_success(responses: DataFrame) -> DataFrame:
    """Return each page's responses up to and including its first success."""
    first_success = (
        responses.where(IS_SUCCESSFUL)
        .groupBy(*PAGE_KEY)
        .agg(*aliased_columns(good_id="min(fetch_id)"))
    )
    return (
        lookup_join(responses, first_success, PAGE_KEY, "left")
        .where("good_id IS NULL OR fetch_id <= good_id")
        .drop("good_id")
    )


def summarize_crawls(crawls: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each crawl's ``status`` and its planned page, fetched page, request and result counts."""
    agg_exprs = {
        "planned_pages": "count(*)",
        "fetched_pages": "count(fetch_id)",
        "requests": "sum(attempts)",
        "results": "sum(result_count)",
    }
    status_expr = """
        CASE
            WHEN reported_count IS NULL THEN 'unreachable'
            WHEN fetched_pages = planned_pages THEN 'complete'
            ELSE 'partial'
        END
    """
    return (
        crawls.join(
            progress.groupBy("crawl_id").agg(*aliased_columns(**agg_exprs)),
            "crawl_id",
            "left",
        )
        .fillna(0, list(agg_exprs))
        .selectExpr(
            "crawl_id",
            "course_id",
            "reported_count",
            *agg_exprs,
            f"{status_expr} AS status",
        )
    )


def plan_remaining_requests(crawls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return planned pages with no successful response yet, numbered per crawl in fetch order."""
    progress = get_page_progress(
        plan_page_requests(crawls), pages.with_envelope(fetches)
    )
    attempt_cols = ("attempts", "last_status", "last_tried_at")
    pending_df = progress.where("fetch_id IS NULL").select(
        *PAGE_KEY, "course_id", *attempt_cols
    )
    row_number = RunningAggregate("sum", "1L", ("crawl_id",))
    numbered_df = with_running_aggregates(
        materialize(pending_df), ["crawl_id", "-page_no"], {"step": row_number}
    )
    return numbered_df.selectExpr(
        *PAGE_KEY, "course_id", "int(step) AS step", *attempt_cols
    )


def extract_listed_ids(fetches: DataFrame) -> DataFrame:
    """Explode each page's first successful response into ``id`` and its position, ``place``.

    A page with no ids yields one row with a null ``id``.
    """
    id_lists = pages.get_successful_fetches(fetches).selectExpr(
        *PAGE_KEY,
        "fetch_id",
        "total_count",
        "result_count",
        f"{pages.result_ids()} AS ids",
    )
    first_responses = pages.keep_first_response_per_page(id_lists)
    return first_responses.selectExpr(
        "* EXCEPT (ids)", "posexplode_outer(ids) AS (place, id)"
    )


def check_crawl_completeness(crawls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Reconcile each crawl's distinct review count with the count that the service reported.

    Pages shift when reviews are added or removed during a crawl, causing duplicates or gaps.
    """
    # Count page-level metrics once, on the page's first row (the null-id row for an empty page).
    is_first_in_page = "coalesce(place, 0) = 0"
    agg_exprs = aliased_columns(
        good_pages=f"count_if({is_first_in_page})",
        result_count=f"sum(IF({is_first_in_page}, result_count, 0))",
        distinct_ids="count(DISTINCT id)",
        ids="count(id)",
        count_changed="min(total_count) <> max(total_count)",
    )
    crawl_counts = extract_listed_ids(fetches).groupBy("crawl_id").agg(*agg_exprs)
    return (
        crawls.join(crawl_counts, "crawl_id", "left")
        .fillna(0, ["good_pages", "result_count", "distinct_ids", "ids"])
        .selectExpr(
            "crawl_id",
            "course_id",
            "reported_count",
            "good_pages",
            "result_count",
            "distinct_ids",
            "ids - distinct_ids AS repeated_ids",
            "reported_count - distinct_ids AS missing",
            "coalesce(count_changed, false) AS count_changed",
        )
    )


def measure_replay_order_violations(fetches: DataFrame) -> DataFrame:
    """Return the count and maximum lateness of out-of-order reviews in each crawl's replay."""
    accepted_df = pages.validate_results(pages.good_pages(fetches)).where(
        pages.IS_ACCEPTED
    )
    event_times = materialize(accepted_df.select(*PAGE_KEY, "created", "position"))
    agg_exprs = aliased_columns(
        review_count="count(*)",
        order_breaks="count_if(created < reached)",
        max_step_back_ms=f"max({millis_between('created', 'reached')})",
        oldest="min(created)",
        newest="max(created)",
    )
    max_event_time = RunningAggregate("max", "created", ("crawl_id",))
    replay_df = with_running_aggregates(
        event_times, pages.REPLAY_ORDER, {"reached": max_event_time}
    )
    return replay_df.groupBy("crawl_id").agg(*agg_exprs)


def compute_recrawl_priorities(
    crawls: DataFrame,
    log: DataFrame,
    now: datetime,
    windows: HoppingWindows = RECENT_WINDOWS,
) -> DataFrame:
    """Assign each active course a recrawl ``priority``, ranked by its estimated new reviews.

    The estimate is its recent reviews per day times the days since its last crawl with a reported
    count. A course with no such crawl in the current window counts as stale since the window start.
    """
    window_start, _ = windows.current(now)
    recent_activity = (
        log.where(f"{IS_REVIEW} AND {in_time_range('created', window_start, now)}")
        .groupBy("course_id")
        .agg(*aliased_columns(recent_reviews="count(DISTINCT review_id)"))
    )
    latest_crawls = (
        crawls.where(
            f"reported_count IS NOT NULL AND started_at <= {timestamp_literal(now)}"
        )
        .groupBy("course_id")
        .agg(*aliased_columns(last_crawled_at="max(started_at)"))
    )
    elapsed_micros = f"{to_micros(now)} - unix_micros(greatest(last_crawled_at, {timestamp_literal(window_start)}))"
    estimate_expr = f"recent_reviews * (({elapsed_micros}) / {to_micros(now) - to_micros(window_start)}) AS expected_reviews"
    courses = materialize(
        recent_activity.join(latest_crawls, "course_id", "left").selectExpr(
            "*", estimate_expr
        )
    )
    order_by = ["-floor(expected_reviews * 1e6)", "course_id"]
    return with_running_aggregates(
        courses, order_by, {"priority": RunningAggregate("sum", "1L", ())}
    )


def summarize_fetch_health(fetches: DataFrame) -> DataFrame:
    """Return request counts by status, retries and bytes received for each UTC day."""
    count_exprs = {
        "requests": "count(*)",
        "no_reply": "count_if(http_status IS NULL)",
        "throttled": "count_if(http_status = 429)",
        "succeeded": "count_if(http_status = 200)",
        "other_errors": "count_if(http_status NOT IN (200, 429))",
    }
    page_day_aggs = aliased_columns(
        **count_exprs,
        first_id="min(fetch_id)",
        body_bytes="sum(coalesce(octet_length(body), 0))",
    )
    # Every request for a page is a retry except the first, so flag the day of the first attempt.
    has_first_attempt = (
        f"first_id = min(first_id) OVER (PARTITION BY {', '.join(PAGE_KEY)})"
    )
    daily_aggs = aliased_columns(
        **{name: f"sum({name})" for name in count_exprs},
        retries="sum(requests) - count_if(has_first)",
        crawl_count="count(DISTINCT crawl_id)",
        body_bytes="sum(body_bytes)",
        failure_rate="sum(requests - succeeded) / sum(requests)",
    )
    return (
        fetches.groupBy(*PAGE_KEY, *aliased_columns(fetch_day=utc_date("fetched_at")))
        .agg(*page_day_aggs)
        .selectExpr("*", f"{has_first_attempt} AS has_first")
        .groupBy("fetch_day")
        .agg(*daily_aggs)
    )
