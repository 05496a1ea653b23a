"""DuckDB SQL queries for the batch statistics."""

from starledger.queries.common_sql import (
    COUNTABLE,
    COUNT_COLUMNS,
    EPOCH,
    FIRST_DELIVERIES,
    IN_CURRENT_WINDOW,
    LOG,
    NOW,
    average,
    average_and_counts,
    in_utc,
    stats_per_course,
    stats_per_feed,
    signed_count,
    signed_sum,
    stats_select_list,
    with_bucket,
)

COURSE_RATING_PROFILE = stats_per_course(f"{with_bucket(COUNTABLE)} WHERE is_valid")

LIFETIME_STATS = stats_per_course(COUNTABLE)

RECENT_STATS = stats_per_course(f"{COUNTABLE} WHERE {IN_CURRENT_WINDOW}")

INCREMENTAL_STATS = f"""
WITH saved AS {in_utc("served_lifetime", "last_review_time")},
fresh AS (SELECT course_id, {stats_select_list()}, max(created) AS newest FROM {COUNTABLE} GROUP BY 1)
SELECT course_id, fresh.course_title,
    (fresh.sum_rating + coalesce(saved.sum_rating, 0))
        / nullif(fresh.count_reviews + coalesce(saved.count_reviews, 0), 0) AS average_rating,
    {", ".join(f"fresh.{name} + coalesce(saved.{name}, 0) AS {name}" for name in COUNT_COLUMNS)},
    greatest(newest, coalesce(saved.last_review_time, {EPOCH})) AS last_review_time,
    fresh.sum_rating + coalesce(saved.sum_rating, 0) AS sum_rating
FROM fresh LEFT JOIN saved USING (course_id)
UNION ALL
SELECT * FROM saved ANTI JOIN fresh USING (course_id)
"""

DAILY_STATS = f"""
SELECT course_id, created::DATE AS review_day, {stats_select_list()} FROM {COUNTABLE} GROUP BY 1, 2
"""

HOPPING_STATS = f"""
SELECT course_id, created::DATE - to_days(back::INT) AS window_start,
    window_start + INTERVAL 91 DAY AS window_end, {stats_select_list()}
FROM (SELECT *, unnest(range(91)) AS back FROM {COUNTABLE})
GROUP BY 1, 2
"""

FRESH_REVIEWS = f"""
SELECT record_id, review_id, course_id, created, {IN_CURRENT_WINDOW} AS in_current_window,
    created + INTERVAL 90 DAY >= {NOW} AS unexpired
FROM {LOG} WHERE created + INTERVAL 91 DAY >= {NOW}
"""

TTL_STATS = f"""
SELECT course_id, {stats_select_list("FILTER (NOT expired)")}, count(*) FILTER (expired) AS expired_count
FROM (SELECT *, created + INTERVAL 90 DAY < {NOW} AS expired FROM {FIRST_DELIVERIES})
GROUP BY course_id
"""

CURRENT_VERSIONS = f"""(
    SELECT *, count(*) OVER review AS deliveries FROM {COUNTABLE}
    WINDOW review AS (PARTITION BY review_id)
    QUALIFY NOT bool_or(rating LIKE '-%') OVER review
        AND row_number() OVER (review ORDER BY modified DESC NULLS LAST, record_id DESC) = 1)"""

CURRENT_REVIEW_STATS = stats_per_course(CURRENT_VERSIONS)

LIFETIME_CHANGELOG = f"""
SELECT record_id, course_id, {stats_select_list("OVER so_far", "course.title", "max(created) OVER so_far")}
FROM {COUNTABLE} WINDOW so_far AS (PARTITION BY course_id ORDER BY record_id)
"""

RECENT_CHANGELOG = f"""
WITH numbered AS (
    SELECT *,
        count(*) OVER (PARTITION BY course_id ORDER BY created::DATE
                       RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        + row_number() OVER (PARTITION BY course_id, created::DATE ORDER BY created, record_id)
        - 1 AS earlier_rows
    FROM {COUNTABLE})
SELECT record_id, course_id, created::DATE + INTERVAL 1 DAY AS window_end,
    {stats_select_list("OVER covered", "course.title", "created")}
FROM numbered
WINDOW covered AS (PARTITION BY course_id ORDER BY created, record_id
                   ROWS BETWEEN earlier_rows PRECEDING AND CURRENT ROW)
"""

MONTH_END_STATS = f"""
SELECT course_id, cutoff::DATE AS cutoff,
    {signed_count()} AS lifetime_count, {average()} AS lifetime_average,
    {signed_count("FILTER (recent)")} AS recent_count,
    {average("FILTER (recent)")} AS recent_average
FROM (
    SELECT *, created >= cutoff - INTERVAL 91 DAY AND created < cutoff AS recent
    FROM {COUNTABLE}
    JOIN generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)
        AS cutoffs(cutoff) ON arrived_at < cutoff)
GROUP BY 1, 2
"""

_RECENT_FILTER = f"FILTER ({IN_CURRENT_WINDOW})"
_PREVIOUS_FILTER = (
    "FILTER (created >= TIMESTAMP '2024-12-31' AND created < TIMESTAMP '2025-04-01')"
)

RECENT_VS_LIFETIME = f"""
SELECT course_id, {signed_count()} AS lifetime_count, {average()} AS lifetime_average,
    {signed_count(_RECENT_FILTER)} AS recent_count, {average(_RECENT_FILTER)} AS recent_average,
    {signed_count(_PREVIOUS_FILTER)} AS previous_count, {average(_PREVIOUS_FILTER)} AS previous_average,
    recent_average - lifetime_average AS gap_to_lifetime,
    recent_average - previous_average AS gap_to_previous
FROM {COUNTABLE} GROUP BY course_id
"""

TOP_COURSES = f"""
SELECT feed,
    row_number() OVER (
        PARTITION BY feed ORDER BY average_rating DESC, count_reviews DESC, course_id
    )::INT AS place,
    course_id, course_title, average_rating, count_reviews, sum_rating
FROM ({stats_per_feed(COUNTABLE)}) WHERE count_reviews >= 10 QUALIFY place <= 20
"""

STATS_ROLLUP = f"""
SELECT ['course_month', 'course', 'month', 'all'][grouping(course_id, review_month) + 1] AS grain,
    course_id, review_month, {average_and_counts()}, {signed_sum()} AS sum_rating
FROM (SELECT *, date_trunc('month', created)::DATE AS review_month FROM {COUNTABLE})
GROUP BY CUBE (course_id, review_month) HAVING count(*) > 0
"""

STATS_BY_REVIEWER = f"""
WITH timed AS (
    SELECT record_id, coalesce(
        last_value(IF(modified BETWEEN {EPOCH} AND arrived_at, modified, NULL) IGNORE NULLS)
            OVER (PARTITION BY source_partition ORDER BY record_id), {NOW}) AS event_time
    FROM {LOG})
SELECT feed, trim(reviewer.display_name, ' ') AS group_key, {average_and_counts()},
    max(event_time) AS last_event_time, {signed_sum()} AS sum_rating
FROM {COUNTABLE} JOIN timed USING (record_id), unnest(['long-term-stats', 'recent-stats']) f(feed)
WHERE group_key IS NOT NULL AND (feed = 'long-term-stats'
    OR event_time >= TIMESTAMP '2025-04-01' AND event_time < TIMESTAMP '2025-07-01')
GROUP BY 1, 2
"""
