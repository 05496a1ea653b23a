"""DuckDB SQL queries that reproduce the final outputs of the streaming jobs."""

from starledger.queries.common_sql import (
    COUNTABLE,
    LOG,
    NOW,
    NON_RETRACTIONS,
    stats_per_feed,
    stats_select_list,
)

PUBLISHED_STATS = stats_per_feed(COUNTABLE)

OPEN_WINDOW_STATS = f"""
SELECT course_id, window_start, window_start + INTERVAL 91 DAY AS window_end, {stats_select_list()}
FROM (SELECT *, created::DATE - to_days(unnest(range(91))::INT) AS window_start FROM {COUNTABLE})
WHERE created <= arrived_at AND arrived_at < window_start + INTERVAL 91 DAY
GROUP BY 1, 2
"""

MOVING_RECENT_STATS = f"""
WITH heads AS (
    SELECT course_id, max(record_id) AS head, arg_max(arrived_at::DATE, record_id) AS today
    FROM {COUNTABLE} WHERE arrived_at::DATE - created::DATE BETWEEN 0 AND 90 GROUP BY course_id)
SELECT course_id, today + INTERVAL 1 DAY AS window_end, {stats_select_list()}
FROM {COUNTABLE} JOIN heads USING (course_id)
WHERE record_id <= head AND today - created::DATE BETWEEN 0 AND 90
GROUP BY 1, 2
"""

_CUMULATIVE_STATS = stats_select_list(
    "OVER so_far",
    "arg_max_null(course.title, record_id) OVER so_far",
    "max(created) OVER so_far",
)

DAILY_CHANGELOG = f"""
SELECT course_id::VARCHAR AS course_key, arrived_at::DATE AS publish_day, course_id, {_CUMULATIVE_STATS}
FROM {COUNTABLE} WINDOW so_far AS (PARTITION BY course_id ORDER BY arrived_at::DATE)
QUALIFY row_number() OVER (PARTITION BY course_id, arrived_at::DATE) = 1
"""


def _deduplicate_with_ttl(reviews_sql: str) -> str:
    return f"""(
    WITH RECURSIVE live AS (SELECT * FROM {reviews_sql} WHERE arrived_at <= created + INTERVAL 90 DAY),
    winners AS (
        SELECT review_id, min(record_id) AS won, arg_min(created, record_id) AS since
        FROM live GROUP BY review_id
        UNION ALL
        SELECT review_id, min(record_id), arg_min(created, record_id)
        FROM live JOIN winners USING (review_id)
        WHERE record_id > won AND arrived_at > since + INTERVAL 90 DAY GROUP BY review_id)
    SELECT *, created + INTERVAL 90 DAY AS expiry FROM live
    WHERE record_id IN (SELECT won FROM winners))"""


def expiring_stats(reviews_sql: str) -> str:
    """Build a query for per-course statistics over deduplicated, unexpired reviews."""
    unexpired_stats_sql = stats_select_list(f"FILTER (expiry >= {NOW})")
    return f"SELECT course_id, {unexpired_stats_sql} FROM {_deduplicate_with_ttl(reviews_sql)} GROUP BY course_id"


_ADMITTED = _deduplicate_with_ttl(NON_RETRACTIONS)

ADMITTED_RECORDS = (
    f"SELECT record_id, review_id, course_id, rating, created FROM {_ADMITTED}"
)

SIGNED_RECORDS = f"""
SELECT record_id, 'admit' AS kind, review_id, course_id, rating, created, arrived_at AS effective_at
FROM {_ADMITTED}
UNION ALL
SELECT record_id, 'retract', review_id, course_id, '-' || rating, created, expiry
FROM {_ADMITTED} WHERE expiry < {NOW}
"""

EXPIRING_STATS = expiring_stats(NON_RETRACTIONS)

EDIT_CORRECTIONS = f"""
WITH takeovers AS (
    SELECT * FROM {NON_RETRACTIONS} WHERE modified IS NOT NULL
    QUALIFY coalesce(modified > max(modified) OVER (
        PARTITION BY review_id ORDER BY record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT record_id, 'add' AS kind, review_id, course_id, rating FROM takeovers
UNION ALL
SELECT record_id, 'retract', review_id, lag(course_id) OVER review, '-' || lag(rating) OVER review
FROM takeovers WINDOW review AS (PARTITION BY review_id ORDER BY record_id)
QUALIFY row_number() OVER review > 1
"""

ARCHIVE_CONTENTS = f"""
SELECT date_trunc('month', arrived_at)::DATE AS arrival_month, source_partition,
    count(*) AS records, count(*) FILTER (review_id IS NULL) AS empty_records,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id,
    coalesce(sum(length(content)), 0)::BIGINT AS content_chars
FROM {LOG} GROUP BY 1, 2
"""
