"""DuckDB SQL queries for screening, routing and fraud signals."""

from starledger.queries.common_sql import (
    AUTHOR,
    COUNTABLE,
    FIRST_DELIVERIES,
    IN_CURRENT_WINDOW,
    IS_COMPLETE,
    LABELS,
    LOG,
    NON_RETRACTIONS,
    RATING_VALUE,
    average,
    in_utc,
    signed_count,
    stats_select_list,
    with_bucket,
)

SCREENED_RECORDS = f"""
SELECT record_id, review_id, course_id, bucket, IF(is_valid, 'valid', 'fraud') AS route
FROM {with_bucket(LOG)}
"""

TEXT_HASH_ROUTES = f"""
SELECT record_id, review_id,
    IF({IS_COMPLETE}, ('0x' || md5(form)[1:8])::BIGINT % 100, NULL)::INT AS bucket,
    IF(bucket >= 5, 'valid', 'fraud') AS route
FROM (
    SELECT *, array_to_string([coalesce(length(field) || ':' || field, '-') FOR field IN [
        review_id::VARCHAR, title, content, rating,
        epoch_ms(date_trunc('millisecond', created))::VARCHAR,
        epoch_ms(date_trunc('millisecond', modified))::VARCHAR,
        reviewer.title, reviewer.name, reviewer.display_name,
        course_id::VARCHAR, course.title, course.url]], '') AS form
    FROM {LOG})
"""

TRIAGE_ROUTES = f"""
SELECT record_id, review_id, coalesce(holding[1], 'other') AS route, len(holding)::INT rules_matched
FROM (
    SELECT *, [name FOR name IN [
        IF(contains(rating, '-'), 'retraction', NULL),
        IF(created + INTERVAL 91 DAY < arrived_at, 'backfill', NULL),
        IF(rating IN ('0.5', '1.0', '1.5'), 'complaint', NULL),
        IF(length(content) > 0, 'commented', NULL)] IF name IS NOT NULL] AS holding
    FROM {LOG})
"""

ROUTE_METRICS = f"""
SELECT tap, count(record_id) AS records, count(*) FILTER (contains(rating, '-')) AS retractions,
    max(record_id) AS last_record_id, max(created) AS newest_created
FROM (VALUES ('valid'), ('fraud'), ('recent')) AS taps(tap)
LEFT JOIN {with_bucket(LOG)} ON CASE tap
    WHEN 'valid' THEN is_valid WHEN 'fraud' THEN NOT is_valid
    ELSE is_valid AND {IN_CURRENT_WINDOW} END
GROUP BY tap
"""

SCREENING_IMPACT = f"""
SELECT course_id, {signed_count()} AS all_count, {average()} AS all_average,
    {signed_count("FILTER (is_valid)")} AS valid_count,
    {average("FILTER (is_valid)")} AS valid_average,
    count(*) FILTER (NOT is_valid) AS fraud_records, fraud_records / count(*) AS fraud_share
FROM {with_bucket(COUNTABLE)} GROUP BY course_id
"""

_FIRST_LABELLED = f"""(
    SELECT * FROM {LOG} JOIN {LABELS} USING (review_id)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY record_id) = 1)"""

SHARE_SWEEP = f"""
SELECT share::INT AS fraud_percent,
    count(*) FILTER (flagged AND is_fraud) AS true_positives,
    count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (
    SELECT share, is_fraud, bucket IS NULL OR bucket < share AS flagged
    FROM range(101) AS shares(share) LEFT JOIN {with_bucket(_FIRST_LABELLED)} ON true)
GROUP BY share
"""

VERDICT_FLIPS = f"""
SELECT review_id, count(*) FILTER (route = 'valid') AS valid_records,
    count(*) FILTER (route = 'fraud') AS fraud_records,
    count(*) FILTER (route <> previous) AS flips,
    arg_min(route, record_id) AS first_route, arg_max(route, record_id) AS last_route
FROM (SELECT *, lag(route) OVER (PARTITION BY review_id ORDER BY record_id) AS previous
      FROM ({SCREENED_RECORDS}) WHERE review_id IS NOT NULL)
GROUP BY review_id HAVING valid_records > 0 AND fraud_records > 0
"""

MODERATED_STATS = f"""
SELECT course_id, {stats_select_list()}, count(*) FILTER (is_reversal) AS reversals
FROM (
    SELECT *, false AS is_reversal FROM {COUNTABLE}
    UNION ALL
    SELECT * REPLACE (IF(rating LIKE '-%', rating[2:], '-' || rating) AS rating), true
    FROM {COUNTABLE} WHERE review_id IN (SELECT review_id FROM {LABELS} WHERE is_fraud))
GROUP BY course_id
"""

REVIEW_BURSTS = f"""
WITH rated AS (SELECT course_id, created::DATE AS day, {RATING_VALUE} AS stars FROM {FIRST_DELIVERIES}),
days AS (
    SELECT course_id, day AS review_day, count(*) AS review_count, avg(stars) AS day_average,
        count(*) FILTER (stars <= 1 OR stars >= 5) AS extreme_count
    FROM rated GROUP BY 1, 2 HAVING review_count >= 5)
SELECT days.course_id, review_day, review_count, count(stars) AS prior_count,
    day_average, avg(stars) AS prior_average, extreme_count
FROM days LEFT JOIN rated
    ON rated.course_id = days.course_id AND day BETWEEN review_day - 28 AND review_day - 1
GROUP BY 1, 2, 3, 5, 7 HAVING 28 * review_count >= 5 * prior_count
"""

_PRECEDING_ROWS = "ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

RISK_SIGNALS = f"""
SELECT review_id, course_id, {RATING_VALUE} AS rating_value,
    count(*) OVER (PARTITION BY course_id {_PRECEDING_ROWS}) AS course_prior_count,
    avg({RATING_VALUE}) OVER (PARTITION BY course_id {_PRECEDING_ROWS}) AS course_prior_average,
    count(*) OVER (PARTITION BY course_id, rating, created::DATE {_PRECEDING_ROWS}) AS same_day_peers,
    IF(author IS NULL, NULL, count(*) OVER (PARTITION BY author {_PRECEDING_ROWS})) AS name_prior_count,
    IF(author IS NULL, NULL, count(*) OVER (PARTITION BY author, course_id {_PRECEDING_ROWS}))
        AS name_course_count
FROM (SELECT *, {AUTHOR} AS author FROM {FIRST_DELIVERIES})
"""

BURST_ARRIVALS = f"""
SELECT own.record_id, own.review_id, own.course_id, own.rating, own.arrived_at,
    count(DISTINCT peer.review_id) AS peer_count
FROM {NON_RETRACTIONS} AS own JOIN {NON_RETRACTIONS} AS peer
    ON peer.course_id = own.course_id AND peer.rating = own.rating
    AND peer.record_id < own.record_id AND peer.review_id <> own.review_id
    AND peer.arrived_at BETWEEN own.arrived_at - INTERVAL 60 MINUTE AND own.arrived_at
GROUP BY 1, 2, 3, 4, 5 HAVING peer_count >= 3
"""

MATCHED_VERDICTS = f"""
SELECT label_id, record_id, review_id, course_id, rating, is_fraud,
    floor((epoch_us(labeled_at) - epoch_us(arrived_at)) / 1000)::BIGINT AS delay_ms
FROM {in_utc("fraud_labels", "labeled_at")} JOIN {LOG} USING (review_id)
WHERE is_fraud IS NOT NULL
  AND labeled_at BETWEEN arrived_at - INTERVAL 14 DAY AND arrived_at + INTERVAL 14 DAY
"""
