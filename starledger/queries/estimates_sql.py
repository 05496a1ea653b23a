"""DuckDB reference queries that compute the exact values for the approximate queries."""

from starledger.queries.common_sql import AUTHOR, EPOCH, LOG

COURSE_AUTHORS = f"""
SELECT course_id, count(*) AS records, count(DISTINCT {AUTHOR}) AS authors
FROM reviews WHERE course_id IS NOT NULL AND {AUTHOR} IS NOT NULL GROUP BY course_id
"""

WINDOW_AUTHORS = f"""
SELECT to_timestamp(epoch(start_day)) AS window_start, count(*) AS records,
    count(DISTINCT author) AS authors
FROM (SELECT {AUTHOR} AS author, created::DATE - unnest(range(91))::INT AS start_day FROM {LOG})
WHERE author IS NOT NULL AND start_day IS NOT NULL GROUP BY start_day
"""

SORTED_DELAYS = f"""
SELECT date_trunc('month', arrived_at)::DATE AS arrival_month,
    list_sort(list((epoch_us(arrived_at) - epoch_us(created)) // 1000)) AS delays
FROM {LOG} WHERE created BETWEEN {EPOCH} AND arrived_at GROUP BY 1
"""
