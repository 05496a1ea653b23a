"""DuckDB reference queries for the review log's encoding, validation and version history."""

from starledger.queries.common_sql import (
    COUNTABLE,
    EPOCH,
    IS_COMPLETE,
    LOG,
    NOW,
    RECORD_HEX,
    WEIGHT,
)
from starledger.queries.serving_sql import SERVED
from starledger.queries.statistics_sql import CURRENT_VERSIONS
from starledger.queries.streams_sql import SIGNED_RECORDS

AVRO_REVIEWS = f"""
SELECT review_id, title, content, rating,
    date_trunc('millisecond', created) AS created, date_trunc('millisecond', modified) AS modified,
    reviewer.title AS user_title, reviewer.name AS user_name,
    reviewer.display_name AS user_display_name,
    course_id, course.title AS course_title, course.url AS course_url
FROM {LOG} WHERE {IS_COMPLETE}
"""

AVRO_STATISTICS = f"""
SELECT * REPLACE (coalesce(average_rating, 0) AS average_rating,
                  date_trunc('millisecond', last_review_time) AS last_review_time)
FROM {SERVED}
"""

ENCODED_FRAMES = f"""
SELECT record_id, course_id::VARCHAR AS course_key, '0000000001' || {RECORD_HEX} AS payload_hex
FROM {LOG} WHERE {IS_COMPLETE}
"""

REJECTED_RECORDS = f"""
SELECT record_id, review_id, course_id, rating, CASE
    WHEN review_id IS NULL THEN 'empty'
    WHEN NOT {IS_COMPLETE} THEN 'missing_field'
    WHEN NOT regexp_full_match(rating, '-?[0-9]+([.][0-9]+)?') THEN 'bad_rating'
    WHEN created < {EPOCH} THEN 'before_epoch'
    WHEN created > arrived_at + INTERVAL 1 HOUR THEN 'future' END AS reason
FROM {LOG} WHERE reason IS NOT NULL
"""

EVENT_TIME = f"""
SELECT record_id, source_partition, coalesce(carried, {NOW}) AS event_time,
    CASE WHEN created >= {EPOCH} THEN 'created'
         WHEN carried IS NOT NULL THEN 'previous' ELSE 'clock' END AS origin
FROM (
    SELECT *, last_value(IF(created >= {EPOCH}, created, NULL) IGNORE NULLS)
        OVER (PARTITION BY source_partition ORDER BY record_id) AS carried
    FROM {LOG})
"""

DROPPED_WINDOW_UPDATES = f"""
WITH timed AS (
    SELECT created, max(created) OVER (PARTITION BY source_partition ORDER BY record_id) AS clock
    FROM {LOG} WHERE created BETWEEN {EPOCH} AND arrived_at),
losses AS (
    SELECT grace_days, created, len([
        n FOR n IN range(1, 92) IF created::DATE + to_days(n::INT + grace_days) <= clock]) AS closed
    FROM (VALUES (0), (1), (7), (30), (90)) AS graces(grace_days) LEFT JOIN timed ON true)
SELECT grace_days, count(created) AS records,
    count(*) FILTER (closed BETWEEN 1 AND 90) AS partly_lost,
    count(*) FILTER (closed = 91) AS fully_lost, sum(closed)::BIGINT AS updates_lost
FROM losses GROUP BY grace_days
"""

CURRENT_REVIEWS = f"""
SELECT review_id, record_id, course_id, rating, content, created, modified, deliveries
FROM {CURRENT_VERSIONS}
"""

DUPLICATE_DELIVERIES = f"""
SELECT course_id, sum(sent)::BIGINT AS records, count(*) AS review_count,
    sum(sent - versions)::BIGINT AS resent, count(*) FILTER (given_versions >= 2) AS edited,
    count(*) FILTER (taken_back > 0) AS retracted,
    count(*) FILTER (taken_back > sent - taken_back) AS over_retracted
FROM (
    SELECT course_id, count(*) AS sent, count(*) FILTER (rating LIKE '-%') AS taken_back,
        count(DISTINCT (rating, modified, content)) AS versions,
        count(DISTINCT (rating, modified, content)) FILTER (rating NOT LIKE '-%') AS given_versions
    FROM {COUNTABLE} GROUP BY course_id, review_id)
GROUP BY course_id
"""

UNMATCHED_RETRACTIONS = f"""
WITH balances AS (
    SELECT *, ltrim(rating, '-') AS given,
        sum({WEIGHT}) OVER (PARTITION BY review_id, course_id, given ORDER BY record_id) AS balance
    FROM {COUNTABLE})
SELECT record_id, review_id, course_id, rating FROM balances
QUALIFY balance < least(0, min(balance) OVER (
    PARTITION BY review_id, course_id, given ORDER BY record_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

RETAINED_PER_DAY = f"""
SELECT effective_at::DATE AS day, count(*) FILTER (kind = 'admit') AS admitted,
    count(*) FILTER (kind = 'retract') AS expired,
    sum(admitted - expired) OVER (ORDER BY day)::BIGINT AS held
FROM ({SIGNED_RECORDS}) WHERE effective_at <= {NOW} GROUP BY day
"""

COURSE_TITLE_HISTORY = f"""
WITH marked AS (
    SELECT *, course IS DISTINCT FROM lag(course) OVER arrival AS renamed
    FROM {LOG} WHERE course_id IS NOT NULL AND course IS NOT NULL
    WINDOW arrival AS (PARTITION BY course_id ORDER BY record_id)),
numbered AS (
    SELECT *, sum(renamed::INT) OVER (PARTITION BY course_id ORDER BY record_id)::INT AS version_no
    FROM marked)
SELECT course_id, version_no, course.title AS course_title, course.url AS course_url,
    arg_min(arrived_at, record_id) AS valid_from,
    lead(valid_from) OVER (PARTITION BY course_id ORDER BY version_no) AS valid_to,
    count(*) AS records
FROM numbered GROUP BY 1, 2, 3, 4
"""
