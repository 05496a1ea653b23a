"""DuckDB SQL queries for the serving tables and feed audits."""

from starledger.queries.common_sql import (
    COUNTABLE,
    COUNT_COLUMNS,
    STAR_TEXTS,
    NON_RETRACTIONS,
    in_utc,
    stats_per_feed,
    with_bucket,
)
from starledger.queries.crawling_sql import INGESTED_REVIEWS
from starledger.queries.statistics_sql import RECENT_STATS
from starledger.queries.streams_sql import expiring_stats

SERVED = f"""(
    SELECT 'long-term-stats' AS feed, * FROM {in_utc("served_lifetime", "last_review_time")}
    UNION ALL
    SELECT 'recent-stats', * FROM {in_utc("served_recent", "last_review_time")})"""

_MESSAGES = f"(SELECT DISTINCT * FROM {in_utc('stats_updates', 'last_review_time')})"
_KNOWN_FEED_MESSAGES = (
    f"(SELECT * FROM {_MESSAGES} WHERE feed IN ('long-term-stats', 'recent-stats'))"
)
_SERVED_AND_PUBLISHED = (
    f"(SELECT * FROM {SERVED} UNION ALL BY NAME SELECT * FROM {_KNOWN_FEED_MESSAGES})"
)

UPSERTED_TABLES = f"""
SELECT * EXCLUDE (update_id, published_at)
    REPLACE (IF(isfinite(average_rating), average_rating, NULL) AS average_rating)
FROM {_SERVED_AND_PUBLISHED}
QUALIFY row_number() OVER (PARTITION BY feed, course_id ORDER BY update_id DESC NULLS LAST) = 1
"""

SERVED_FROM_REVIEWS = stats_per_feed(f"{with_bucket(COUNTABLE)} WHERE is_valid")

SERVED_EXPIRING_STATS = f"""
SELECT 'recent-stats-low-api' AS feed, *
FROM ({expiring_stats(f"(SELECT * FROM {with_bucket(NON_RETRACTIONS)} WHERE is_valid)")})
"""

_INGESTED_LOG = f"""(
    SELECT *, row_number() OVER (ORDER BY crawl_id, seq) AS record_id,
        struct_pack(title := user_title, name := user_name, display_name := user_display_name)
            AS reviewer,
        struct_pack(title := course_title, url := course_url) AS course
    FROM ({INGESTED_REVIEWS}))"""

SERVED_FROM_PAGES = stats_per_feed(f"{with_bucket(_INGESTED_LOG)} WHERE is_valid")

REFRESHED_RECENT = f"""
WITH served AS {in_utc("served_recent", "last_review_time")}, fresh AS ({RECENT_STATS})
SELECT course_id, IF(course_id IN (SELECT course_id FROM served), 'updated', 'inserted') AS action,
    * EXCLUDE (course_id)
FROM fresh
UNION ALL
SELECT course_id, 'cleared', course_title, NULL, {"0, " * len(COUNT_COLUMNS)} last_review_time, 0
FROM served ANTI JOIN fresh USING (course_id)
"""

SERVING_LAG = f"""
WITH sent AS (
    SELECT *, count(*) OVER course AS sent_count FROM {_KNOWN_FEED_MESSAGES}
    WINDOW course AS (PARTITION BY feed, course_id) QUALIFY update_id = max(update_id) OVER course)
SELECT feed, course_id, coalesce(sent_count, 0) AS messages,
    served.count_reviews AS served_count, sent.count_reviews AS feed_count,
    CASE WHEN served_count IS NULL THEN 'not_served' WHEN feed_count IS NULL THEN 'no_message'
         WHEN served_count = feed_count AND served.sum_rating = sent.sum_rating THEN 'in_step'
         ELSE 'stale' END AS status
FROM {SERVED} AS served FULL JOIN sent USING (feed, course_id)
"""

MESSAGE_DELTAS = f"""
SELECT update_id, feed, course_id, IF(row_number() OVER course = 1, 'insert', 'update') AS action,
    count_reviews - lag(count_reviews, 1, 0) OVER course AS count_change,
    sum_rating - lag(sum_rating, 1, 0) OVER course AS sum_change
FROM {_SERVED_AND_PUBLISHED}
WINDOW course AS (PARTITION BY feed, course_id ORDER BY update_id NULLS FIRST)
QUALIFY update_id IS NOT NULL
"""

MESSAGE_ANOMALIES = f"""
WITH compared AS (
    SELECT *,
        max(last_review_time) OVER (PARTITION BY feed, course_id ORDER BY update_id) AS reached
    FROM {_MESSAGES}),
checked AS (
    SELECT update_id, unnest([
        IF(least({", ".join(COUNT_COLUMNS)}) < 0, 'negative_count', NULL),
        IF({" + ".join(STAR_TEXTS)} > count_reviews, 'stars_exceed_count', NULL),
        IF(isfinite(average_rating), NULL, 'average_not_finite'),
        IF(isfinite(average_rating) AND count_reviews <> 0
           AND abs(average_rating - sum_rating / count_reviews) > 0.000001,
           'average_mismatch', NULL),
        IF(last_review_time < reached, 'time_went_back', NULL)]) AS problem, feed, course_id
    FROM compared)
SELECT * FROM checked WHERE problem IS NOT NULL
"""
