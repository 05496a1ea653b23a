"""DuckDB reference queries for crawl plans, audits and ingestion results."""

from starledger.queries.common_sql import (
    COUNTABLE,
    NOW,
    NON_RETRACTIONS,
    WEIGHT,
    in_utc,
)

_FETCHES = in_utc("api_fetches", "fetched_at")


def _extract_string(expr: str, path: str) -> str:
    return f"IF(json_type({expr}, '$.{path}') = 'VARCHAR', {expr} ->> '$.{path}', NULL)"


def _extract_id(path: str) -> str:
    text = f"(result ->> '$.{path}')"
    return (
        f"IF(regexp_full_match({text}, '-?[0-9]+'), TRY_CAST({text} AS BIGINT), NULL)"
    )


def _extract_timestamp(path: str) -> str:
    text = f"(result ->> '$.{path}')"
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    parsed = f"date_trunc('millisecond', make_timestamp(epoch_us(TRY_CAST({text} AS TIMESTAMPTZ))))"
    return f"IF(regexp_full_match({text}, '{pattern}'), {parsed}, NULL)"


_RESPONSES = f"""(
    SELECT *, coalesce(http_status = 200 AND json_type(page, '$.count') IN ('BIGINT', 'UBIGINT')
                       AND json_type(page, '$.results') = 'ARRAY', false) AS good,
        IF(good, TRY_CAST(page ->> '$.count' AS BIGINT), NULL) AS total_count,
        IF(good, json_array_length(page, '$.results'), NULL)::INT AS result_count
    FROM (SELECT *, IF(json_valid(body), body, NULL) AS page FROM {_FETCHES}))"""

_SUCCESSFUL_FETCHES = f"(SELECT * FROM {_RESPONSES} WHERE good)"

_SUCCESSFUL_PAGES = f"""(
    SELECT * FROM {_SUCCESSFUL_FETCHES}
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetch_id) = 1)"""


def _unnest_results(pages: str) -> str:
    return f"""(
        SELECT crawl_id, page_no, fetch_id, unnest(range(result_count))::INT AS position,
            unnest(json_extract(page, '$.results[*]')) AS result
        FROM {pages})"""


_RATING = (
    r"""nullif(regexp_extract(result ->> '$.rating', '\A-?[0-9]+([.][0-9]+)?\z'), '')"""
)

_VALIDATED_RESULTS = f"""(
    SELECT *, CASE
        WHEN json_type(result) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN review_id IS NULL THEN 'id'
        WHEN rating IS NULL THEN 'rating'
        WHEN created IS NULL THEN 'created'
        WHEN modified IS NULL THEN 'modified'
        WHEN user_title IS NULL OR user_name IS NULL OR user_display_name IS NULL THEN 'user'
        WHEN course_id IS NULL OR course_title IS NULL OR course_url IS NULL THEN 'course'
        END AS reason
    FROM (
        SELECT *, {_extract_id("id")} AS review_id, {_extract_string("result", "title")} AS title,
            {_extract_string("result", "content")} AS content, {_RATING} AS rating,
            {_extract_timestamp("created")} AS created, {_extract_timestamp("modified")} AS modified,
            {_extract_string("result", "user.title")} AS user_title,
            {_extract_string("result", "user.name")} AS user_name,
            {_extract_string("result", "user.display_name")} AS user_display_name,
            {_extract_id("course.id")} AS course_id, {_extract_string("result", "course.title")} AS course_title,
            {_extract_string("result", "course.url")} AS course_url
        FROM {_unnest_results(_SUCCESSFUL_PAGES)}))"""

_TRAILING_REVIEW_COLUMNS = """content, rating, created, modified, user_title, user_name, user_display_name,
    course_id, course_title, course_url"""

PAGE_PLAN = """
SELECT crawl_id, page::INT AS page_no, course_id, (pages - page + 1)::INT AS step,
    IF(page = pages, reported_count - (pages - 1) * page_size, page_size)::INT AS expected_results,
    format('/courses/{}/reviews?page={}&page_size={}', course_id, page, page_size) AS request_path
FROM (
    SELECT *, unnest(generate_series(1, pages)) AS page
    FROM (SELECT *, ceil(reported_count / page_size)::BIGINT AS pages
          FROM crawls WHERE reported_count > 0 AND page_size > 0))
"""

FETCHED_PAGES = f"""
WITH used AS (
    SELECT * FROM {_RESPONSES}
    QUALIFY count(*) FILTER (good) OVER (
        PARTITION BY crawl_id, page_no ORDER BY fetch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)
SELECT crawl_id, page_no, planned.course_id, count(used.fetch_id) AS attempts,
    IF(bool_or(good), 'fetched', 'failed') AS status,
    max(used.fetch_id) FILTER (good) AS fetch_id, max(used.result_count) AS result_count
FROM ({PAGE_PLAN}) AS planned LEFT JOIN used USING (crawl_id, page_no)
GROUP BY 1, 2, 3
"""

RESUME_CRAWL_PLAN = f"""
SELECT crawl_id, page_no, planned.course_id,
    row_number() OVER (PARTITION BY crawl_id ORDER BY page_no DESC)::INT AS step,
    count(fetch_id) AS attempts, arg_max_null(http_status, fetch_id) AS last_status,
    arg_max(fetched_at, fetch_id) AS last_tried_at
FROM ({PAGE_PLAN}) AS planned LEFT JOIN {_RESPONSES} USING (crawl_id, page_no)
GROUP BY 1, 2, 3 HAVING count(*) FILTER (good) = 0
"""

CRAWL_COMPLETENESS = f"""
WITH used AS (
    SELECT crawl_id, count(*) AS pages, sum(result_count) AS results,
        count(DISTINCT total_count) AS totals
    FROM {_SUCCESSFUL_PAGES} GROUP BY crawl_id),
ids AS (
    SELECT crawl_id, count(DISTINCT {_extract_id("id")}) AS different, count({_extract_id("id")}) AS seen
    FROM {_unnest_results(_SUCCESSFUL_PAGES)} GROUP BY crawl_id)
SELECT crawl_id, course_id, reported_count, coalesce(pages, 0) AS good_pages,
    coalesce(results, 0)::BIGINT AS result_count, coalesce(different, 0) AS distinct_ids,
    coalesce(seen - different, 0) AS repeated_ids, reported_count - distinct_ids AS missing,
    coalesce(totals > 1, false) AS count_changed
FROM crawls LEFT JOIN used USING (crawl_id) LEFT JOIN ids USING (crawl_id)
"""

RETRACTED_DELETIONS = f"""
WITH complete AS (
    SELECT * FROM {in_utc("crawls", "started_at")} AS crawl
    WHERE crawl_id IN (SELECT crawl_id FROM ({CRAWL_COMPLETENESS}) WHERE missing = 0)
      AND NOT EXISTS (
        FROM {_SUCCESSFUL_PAGES} WHERE crawl_id = crawl.crawl_id AND total_count <> crawl.reported_count)
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY started_at DESC, crawl_id DESC) = 1),
listed AS (SELECT crawl_id, {_extract_id("id")} AS review_id FROM {_unnest_results(_SUCCESSFUL_PAGES)}),
deleted AS (
    SELECT * FROM {COUNTABLE} JOIN complete USING (course_id)
    ANTI JOIN listed USING (crawl_id, review_id)
    QUALIFY min(arrived_at) OVER (PARTITION BY course_id, review_id) < started_at)
SELECT course_id, review_id, '-' || ltrim(rating, '-') AS rating, crawl_id,
    sum(weight)::BIGINT AS retractions
FROM (SELECT *, {WEIGHT} AS weight FROM deleted) GROUP BY 1, 2, 3, 4 HAVING retractions > 0
"""

RECRAWL_PRIORITIES = f"""
WITH activity AS (
    SELECT course_id, count(DISTINCT review_id) AS recent_reviews FROM {NON_RETRACTIONS}
    WHERE created >= TIMESTAMP '2025-04-01' AND created < {NOW} GROUP BY course_id),
crawled AS (
    SELECT course_id, max(started_at) AS last_crawled_at FROM {in_utc("crawls", "started_at")}
    WHERE reported_count IS NOT NULL AND started_at <= {NOW} GROUP BY course_id)
SELECT *,
    recent_reviews * (epoch_us({NOW} - greatest(last_crawled_at, TIMESTAMP '2025-04-01'))
                      / epoch_us({NOW} - TIMESTAMP '2025-04-01')) AS expected_reviews,
    row_number() OVER (ORDER BY floor(expected_reviews * 1e6) DESC, course_id) AS priority
FROM activity LEFT JOIN crawled USING (course_id)
"""

FETCH_HEALTH = f"""
SELECT fetched_at::DATE AS fetch_day, count(*) AS requests,
    count(*) FILTER (http_status IS NULL) AS no_reply,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status = 200) AS succeeded,
    requests - no_reply - throttled - succeeded AS other_errors,
    count(*) FILTER (attempt > 1) AS retries, count(DISTINCT crawl_id) AS crawl_count,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    (requests - succeeded) / requests AS failure_rate
FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetch_id) AS attempt
      FROM {_FETCHES})
GROUP BY 1
"""

REPLAY_ORDER_BREAKS = f"""
SELECT crawl_id, count(*) AS review_count, count(*) FILTER (created < reached) AS order_breaks,
    max(epoch_ms(reached) - epoch_ms(created)) AS max_step_back_ms,
    min(created) AS oldest, max(created) AS newest
FROM (
    SELECT *, max(created) OVER (
        PARTITION BY crawl_id ORDER BY page_no DESC, created, position) AS reached
    FROM {_VALIDATED_RESULTS} WHERE reason IS NULL)
GROUP BY crawl_id
"""

PAGE_ENVELOPE = f"""
SELECT fetch_id,
    CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status <> 200 THEN 'http_error'
         WHEN good THEN 'good' ELSE 'bad_body' END AS outcome,
    total_count, IF(good, coalesce({_extract_string("page", "next")}, ''), NULL) AS next_url,
    IF(good, coalesce({_extract_string("page", "previous")}, ''), NULL) AS previous_url, result_count
FROM {_RESPONSES}
"""

PAGE_FIELD_DRIFT = f"""
WITH objects AS (
    SELECT fetch_id, unnest(['', 'user.', 'course.']) AS prefix,
        unnest([result, json_extract(result, '$.user'), json_extract(result, '$.course')]) AS part
    FROM {_unnest_results(_SUCCESSFUL_FETCHES)})
SELECT prefix || member.key AS field_path,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
         WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(member.type) END AS json_type,
    count(*) AS occurrences, min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id
FROM (SELECT * FROM objects WHERE json_type(part) = 'OBJECT'), json_each(part) AS member
GROUP BY 1, 2
"""

REJECTED_RESULTS = f"""
SELECT fetch_id, position, reason, review_id, coalesce(result::VARCHAR, 'null') AS raw_json
FROM {_VALIDATED_RESULTS} WHERE reason IS NOT NULL
"""

INGESTED_REVIEWS = f"""
SELECT crawl_id,
    row_number() OVER (PARTITION BY crawl_id ORDER BY page_no DESC, created, position) AS seq,
    review_id, content AS title, {_TRAILING_REVIEW_COLUMNS}
FROM {_VALIDATED_RESULTS} WHERE reason IS NULL
"""

TITLED_REVIEWS = f"""
SELECT fetch_id, position, review_id, title, {_TRAILING_REVIEW_COLUMNS} FROM {_VALIDATED_RESULTS} WHERE reason IS NULL
"""

MERGED_REVIEWS = f"""
WITH known AS (
    SELECT review_id, struct_pack(course_id, rating, created, modified) AS held
    FROM {NON_RETRACTIONS} QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY modified DESC NULLS LAST, record_id DESC) = 1),
crawled AS (
    SELECT review_id, struct_pack(course_id, rating, created, modified) AS seen
    FROM {_VALIDATED_RESULTS} WHERE reason IS NULL QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY modified DESC, fetch_id DESC, position DESC) = 1),
decided AS (
    SELECT *, CASE
        WHEN held IS NULL THEN 'inserted'
        WHEN seen IS NOT NULL AND (held.modified IS NULL OR seen.modified > held.modified)
            THEN 'updated'
        ELSE 'kept' END AS action
    FROM known FULL JOIN crawled USING (review_id))
SELECT review_id, action, unnest(IF(action = 'kept', held, seen)) FROM decided
"""

CRAWLED_IDS = f"""
SELECT id AS review_id, count(*) AS times_crawled,
    id IN (SELECT review_id FROM reviews WHERE review_id IS NOT NULL) AS seen
FROM (SELECT {_extract_id("id")} AS id FROM {_unnest_results(_SUCCESSFUL_FETCHES)}) WHERE id IS NOT NULL GROUP BY id
"""
