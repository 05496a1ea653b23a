"""Tests for fetching API pages and ingesting them into a review log."""

import json
from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark import cloudpickle

import tests
from starledger.operators import crawls, pages
from starledger.plans import crawl
from starledger.plans.ingest import PageIngest
from starledger.queries import crawling, crawling_sql
from starledger.scratch import materialize
from starledger.sources.service import MAX_CONNECTIONS, HttpService, RecordedService
from starledger.sources.tables import OutOfOrderError, read_table
from tests.support import (
    DAY,
    NOW,
    UTC,
    assert_same,
    make_fetch,
    make_df,
    write_stream_file,
    make_page,
    make_api_review,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def collect_checked_results(spark, body, **options):
    valid_pages_df = pages.good_pages(
        make_df(spark, "api_fetches", [make_fetch(1, body)])
    )
    return collect_rows(
        pages.validate_results(valid_pages_df, **options).orderBy("position")
    )


def make_reviews_newest_first(count):
    return [
        make_api_review(n, created=(NOW + n * DAY).isoformat())
        for n in reversed(range(count))
    ]


def test_parses_result_into_typed_review(spark):
    body = make_page(
        [make_api_review(62, title="a", content="b", modified="2025-03-30T13:13-07:00")]
    )
    [review] = collect_checked_results(spark, body)
    assert review["reason"] is None
    assert (review["review_id"], review["rating"]) == (62, "4.0")
    assert review["title"] == review["content"] == "b"
    assert review["created"] == datetime(2025, 3, 30, 20, 13, 54, tzinfo=UTC)
    assert review["modified"] == datetime(2025, 3, 30, 20, 13, tzinfo=UTC)
    assert (review["user_title"], review["user_name"]) == ("A. Vey", "Ada")
    assert (review["course_id"], review["course_url"]) == (1, "/knots/")
    assert collect_checked_results(spark, body, title_field="title")[0]["title"] == "a"


def test_converts_json_numbers_to_rating_strings(spark):
    expected_ratings = {
        "4": "4",
        "4.0": "4.0",
        "4.50": "4.5",
        '"4.50"': "4.50",
        "45e-1": "4.5",
        "1e999": None,
    }
    expected_ratings["9" * 25] = "9" * 25
    body = make_page([make_api_review(1, rating="RATING")] * len(expected_ratings))
    for json_literal in expected_ratings:
        body = body.replace('"RATING"', json_literal, 1)
    assert [
        review["rating"] for review in collect_checked_results(spark, body)
    ] == list(expected_ratings.values())


def test_accepts_duplicate_json_keys_in_pages_and_results(spark):
    body = make_page([make_api_review(1), make_api_review(2), make_api_review(3)])
    body = body.replace('"_class"', '"_class": 1, "_class"').replace(
        '"next"', '"next": 0, "next"'
    )
    assert [
        (review["review_id"], review["reason"])
        for review in collect_checked_results(spark, body)
    ] == [(review_id, None) for review_id in (1, 2, 3)]


def test_body_must_be_single_well_formed_json_object(spark):
    body = make_page([])
    # These bodies are deliberately corrupted.
    malformed = [
        body + suffix
        for suffix in (',"end of reply"] junk', ',{"seal": "x"}]}', ",{}", "]}", "x")
    ]
    malformed += [body.replace("null", token) for token in ("nul", "NaN", "'a'")] + [
        f"[{body}]",
        "",
    ]
    responses = [
        make_fetch(fetch_id, text)
        for fetch_id, text in enumerate([f" {body}\n", *malformed])
    ]
    outcomes_df = pages.with_envelope(make_df(spark, "api_fetches", responses))
    well_formed_df = outcomes_df.where("outcome <> 'bad_body'")
    assert collect_sorted_values(well_formed_df, "fetch_id", "outcome") == [(0, "good")]


def test_rejected_results_match_reference_sql(spark, data_dir):
    def normalize_raw_json(rows):
        """Normalize whitespace and escapes, preserving key order and numeric types."""
        return [
            row | {"raw_json": json.dumps(json.loads(row["raw_json"]))} for row in rows
        ]

    expected = run_sql(crawling_sql.REJECTED_RESULTS, data_dir).to_pylist()
    quarantined = collect_rows(crawling.quarantine_page_reviews(spark, data_dir))
    assert_same(normalize_raw_json(quarantined), normalize_raw_json(expected))


def test_rejected_result_retains_raw_json_for_repair(spark):
    rejected = [
        make_api_review("r-17", rating=4.0),
        "removed",
        None,
        3,
        "3",
        json.dumps(make_api_review(1)),
        [1],
    ]
    raw_json_values = [
        review["raw_json"]
        for review in collect_checked_results(spark, make_page(rejected))
    ]
    assert raw_json_values == [
        json.dumps(element, separators=(",", ":")) for element in rejected
    ]


def get_quarantined_positions(spark, data_dir, responses):
    write_stream_file(data_dir / "api_fetches.parquet", "api_fetches", responses)
    return collect_sorted_values(
        crawling.quarantine_page_reviews(spark, str(data_dir)), "fetch_id", "position"
    )


def test_quarantine_join_excludes_accepted_text_and_single_response_pages(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(pages, "materialize", materialize_spy)
    body = make_page(
        [
            make_api_review(1, content="Accepted"),
            make_api_review(2, content="Accepted"),
            None,
        ]
    )
    responses = [
        make_fetch(1, body),
        make_fetch(2, body),
        make_fetch(3, body, page_no=2),
    ]
    assert get_quarantined_positions(spark, tmp_path, responses) == [(1, 2), (3, 2)]
    assert "Accepted" not in str([collect_rows(df) for df in materialized_dfs])
    [first_responses_df] = [df for df in materialized_dfs if "first_id" in df.columns]
    assert collect_sorted_values(first_responses_df, "page_no", "first_id") == [(1, 1)]


def test_quarantine_selects_first_responses_with_empty_null_and_duplicate_input(
    spark, tmp_path
):
    null_result_page = make_page([None])
    responses = [make_fetch(1, make_page([])), make_fetch(2, null_result_page)]
    responses += [
        make_fetch(3, make_page([make_api_review(1)]), page_no=2),
        make_fetch(4, null_result_page, page_no=2),
    ]
    responses += [
        make_fetch(5, None, page_no=3),
        *[make_fetch(6, null_result_page, page_no=3)] * 2,
    ]
    responses += [
        make_fetch(fetch_id, null_result_page, crawl_id=None) for fetch_id in (7, 8)
    ]
    responses += [
        make_fetch(9, null_result_page, page_no=None),
        make_fetch(None, null_result_page),
        make_fetch(4, null_result_page, page_no=4),
    ]
    expected = [(fetch_id, 0) for fetch_id in (None, 6, 6, 7, 8, 9)]
    assert get_quarantined_positions(spark, tmp_path / "odd", responses) == expected
    assert get_quarantined_positions(spark, tmp_path / "empty", []) == []


def test_large_crawl_is_planned_without_gaps(spark):
    rows = [
        {
            "crawl_id": 1,
            "course_id": 1,
            "page_size": 100_000,
            "reported_count": 2**31 - 1,
        }
    ]
    plan_df = crawls.plan_page_requests(make_df(spark, "crawls", rows))
    totals_df = plan_df.selectExpr(
        "count(DISTINCT page_no)", "max(step)", "sum(expected_results)"
    )
    assert tuple(totals_df.first()) == (21_475, 21_475, 2**31 - 1)


@pytest.fixture
def three_pages():
    reviews = make_reviews_newest_first(65)
    return [
        make_fetch(
            10 - page_no,
            make_page(reviews[30 * (page_no - 1) : 30 * page_no] + [None]),
            page_no=page_no,
        )
        for page_no in (3, 2, 1)
    ]


def assert_whole_log(ingest):
    actual = collect_sorted_values(
        ingest.reviews.read(), "review_id", "seq", "record_id"
    )
    assert actual == [
        (review_id, review_id + 1, review_id + 1) for review_id in range(65)
    ]
    assert collect_sorted_values(ingest.quarantine.read(), "fetch_id") == [
        (7,),
        (8,),
        (9,),
    ]


def test_ingest_is_incremental_and_skips_processed_pages(spark, tmp_path, three_pages):
    ingest = PageIngest(spark, str(tmp_path))
    refetched_page = make_fetch(20, make_page([make_api_review(999)]), page_no=3)
    for responses in (three_pages[:1], [*three_pages, refetched_page], three_pages):
        ingest.run(make_df(spark, "api_fetches", responses))
    assert_whole_log(ingest)
    assert len(ingest.reviews.loads()) == 2


def test_ingest_rejects_out_of_order_successful_response(spark, tmp_path):
    ingest = PageIngest(spark, str(tmp_path))
    ingest.run(
        make_df(spark, "api_fetches", [make_fetch(5, make_page([make_api_review(1)]))])
    )
    with pytest.raises(OutOfOrderError):
        ingest.run(
            make_df(
                spark, "api_fetches", [make_fetch(4, make_page([make_api_review(2)]))]
            )
        )


def test_empty_page_counts_as_processed(spark, tmp_path):
    ingest = PageIngest(spark, str(tmp_path))
    for response in (
        make_fetch(1, make_page([])),
        make_fetch(2, make_page([make_api_review(1)])),
    ):
        ingest.run(make_df(spark, "api_fetches", [response]))
    assert ingest.reviews.read().count() == ingest.quarantine.read().count() == 0


@pytest.mark.parametrize("output", ["quarantine", "reviews"])
def test_ingest_recovers_from_partial_load(spark, tmp_path, three_pages, output):
    def fail(*_):
        raise OSError("stopped")

    failing_ingest = PageIngest(spark, str(tmp_path))
    getattr(failing_ingest, output).append = fail
    with pytest.raises(OSError, match="stopped"):
        failing_ingest.run(make_df(spark, "api_fetches", three_pages[:2]))
    ingest = PageIngest(spark, str(tmp_path))
    with pytest.raises(ValueError, match="needs the replies"):
        ingest.run(make_df(spark, "api_fetches", three_pages[1:]))
    ingest.run(make_df(spark, "api_fetches", three_pages))
    assert_whole_log(ingest)


def test_ingest_filters_by_course_ids(spark, tmp_path):
    responses = [
        make_fetch(n, make_page([make_api_review(n)]), crawl_id=n, course_id=n)
        for n in (1, 2, 3)
    ]
    ingest = PageIngest(spark, str(tmp_path))
    ingest.run(make_df(spark, "api_fetches", responses), course_ids=[1, 3])
    assert collect_sorted_values(ingest.reviews.read(), "review_id") == [(1,), (3,)]


class FlakySite:
    """Fake HTTP endpoint. Course 1 has five reviews and a flaky page 2; course 2 is unavailable."""

    def __init__(self, log_dir):
        self.log = Path(log_dir) / "requests.txt"

    def requests(self):
        return self.log.read_text().split()

    def __call__(self, url):
        with self.log.open("a") as log_file:
            log_file.write(f"{url}\n")
        query = parse_qs(urlparse(url).query)
        page_no = int(query["page"][0])
        page_size = int(query["page_size"][0])
        attempt = self.requests().count(url) if page_no == 2 else 0
        if attempt == 1:
            raise TimeoutError
        if attempt == 2 or "/courses/2/" in url:
            return 503, "Back soon"
        body = make_page(
            make_reviews_newest_first(5)[
                page_size * (page_no - 1) : page_size * page_no
            ],
            count=5,
        )
        return 200, body[:20] if attempt == 3 else body


def test_crawl_retries_each_kind_of_failure_and_resumes(spark, tmp_path):
    cloudpickle.register_pickle_by_value(tests)
    site = FlakySite(tmp_path)
    crawl_dir = f"{tmp_path}/crawl"
    options = {
        "connections": 2,
        "requests_per_second": 1000,
        "error_pause": 0,
        "get": site,
    }
    service = HttpService("https://reviews.test", {"fields": "all"}, **options)
    courses = [{"crawl_id": n, "course_id": n, "page_size": 2} for n in (1, 2)]
    crawls_df = make_df(spark, "crawls", courses)
    report_columns = (
        "crawl_id",
        "reported_count",
        "fetched_pages",
        "requests",
        "status",
    )

    report_df = crawl.crawl(crawls_df, replace(service, max_attempts=2), crawl_dir)
    assert collect_sorted_values(report_df, *report_columns) == [
        (1, 5, 2, 4, "partial"),
        (2, None, 0, 0, "unreachable"),
    ]
    abandoned_df = crawl.open_abandoned_page_log(spark, crawl_dir).read()
    assert collect_sorted_values(
        abandoned_df, "page_no", "attempts", "last_status"
    ) == [(2, 2, 503)]

    prior_request_count = len(site.requests())
    report_df = crawl.crawl(crawls_df.where("course_id = 1"), service, crawl_dir)
    assert collect_sorted_values(report_df, *report_columns) == [
        (1, 5, 3, 6, "complete")
    ]
    retried_url = "https://reviews.test/courses/1/reviews?page=2&page_size=2&fields=all"
    assert site.requests()[prior_request_count:] == [retried_url] * 2

    ingest = PageIngest(spark, f"{tmp_path}/log")
    ingest.run(crawl.open_response_log(spark, crawl_dir).read())
    assert collect_sorted_values(ingest.reviews.read(), "seq", "review_id") == [
        (n + 1, n) for n in range(5)
    ]


def test_crawl_shares_rate_limit_across_connections_and_writes_in_chunks(
    spark, tmp_path
):
    cloudpickle.register_pickle_by_value(tests)
    options = {"connections": 3, "requests_per_second": 30, "chunk": 9}
    service = HttpService(
        "https://reviews.test", **options, get=lambda _: (200, make_page([]))
    )
    course = {"crawl_id": 1, "course_id": 1, "page_size": 1, "reported_count": 18}
    crawl.fetch_pages(
        crawls.plan_page_requests(make_df(spark, "crawls", [course])),
        service,
        str(tmp_path),
    )
    response_log = crawl.open_response_log(spark, str(tmp_path))
    assert [response_log.read(load).count() for load in response_log.loads()] == [9, 9]
    requests = sorted(
        divmod(n, MAX_CONNECTIONS)[::-1]
        for n, in collect_sorted_values(response_log.read(), "fetch_id")
    )
    intervals = [
        later[1] - earlier[1]
        for earlier, later in pairwise(requests)
        if earlier[0] == later[0]
    ]
    assert len(intervals) == 18 - 3 and min(intervals) >= 100_000


def test_failed_page_is_retried_while_service_responds(spark, tmp_path):
    class SingleResponseService(RecordedService):
        def reply(self, requests):
            return super().reply(requests).orderBy("fetch_id").limit(1)

    responses = [
        make_fetch(n, make_page([]), http_status=200 if n >= 8 else 503)
        for n in range(1, 10)
    ]
    course = {"crawl_id": 1, "course_id": 1, "page_size": 1, "reported_count": 1}
    plan_df = crawls.plan_page_requests(make_df(spark, "crawls", [course]))
    service = SingleResponseService(make_df(spark, "api_fetches", responses))
    progress_df = crawl.fetch_pages(plan_df, service, str(tmp_path))
    assert collect_sorted_values(progress_df, "attempts", "status") == [(8, "fetched")]


def test_stores_one_successful_response_per_page(spark, tmp_path, awkward_dir):
    plan_df = crawls.plan_page_requests(read_table(spark, awkward_dir, "crawls"))
    service = RecordedService(read_table(spark, awkward_dir, "api_fetches"))
    for _ in range(2):
        progress_df = crawl.fetch_pages(plan_df, service, str(tmp_path))
    successful_df = (
        crawl.open_response_log(spark, str(tmp_path)).read().where(pages.IS_SUCCESSFUL)
    )
    fetched_df = progress_df.where("status = 'fetched'")
    assert collect_sorted_values(successful_df, "fetch_id") == collect_sorted_values(
        fetched_df, "fetch_id"
    )


def test_dry_run_crawl_uses_counts_from_probe_requests(spark, data_dir):
    probes_sql = f"""
        SELECT crawl_id, (
            SELECT arg_min(total_count, fetch_id)
            FROM api_fetches JOIN ({crawling_sql.PAGE_ENVELOPE}) USING (fetch_id)
            WHERE page_no = 1 AND crawl_id = crawls.crawl_id) AS reported_count, page_size
        FROM crawls"""
    expected_sql = f"""
        SELECT crawl_id, reported_count,
            IF(reported_count > 0 AND page_size > 0, ceil(reported_count / page_size), 0)::BIGINT
                AS planned_pages
        FROM ({probes_sql})"""
    report_df = crawling.crawl_live_service(spark, data_dir)
    planned_df = report_df.select("crawl_id", "reported_count", "planned_pages")
    assert_same(planned_df, run_sql(expected_sql, data_dir))
