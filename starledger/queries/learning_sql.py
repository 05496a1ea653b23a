"""DuckDB reference queries for fraud rings and risk propagation."""

from starledger.queries.common_sql import (
    AUTHOR,
    FIRST_DELIVERIES,
    LABELS,
    NON_RETRACTIONS,
)

AUTHOR_RINGS = f"""
WITH RECURSIVE visits AS (
    SELECT {AUTHOR} AS author, course_id, created::DATE AS day, min(review_id) AS first_review
    FROM {NON_RETRACTIONS} WHERE author IS NOT NULL GROUP BY 1, 2, 3),
links AS (
    SELECT one.author, other.author AS partner
    FROM visits AS one JOIN visits AS other USING (course_id, day)
    WHERE one.author <> other.author GROUP BY 1, 2 HAVING count(DISTINCT course_id) >= 3),
reach AS (
    SELECT author, author AS member FROM links
    UNION
    SELECT reach.author, partner FROM reach JOIN links ON links.author = reach.member)
SELECT author AS display_name, min(first_review) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE links.author = reach.author) AS link_count
FROM reach
JOIN (SELECT author AS member, min(first_review) AS first_review FROM visits GROUP BY 1)
    USING (member)
GROUP BY author
"""

PROPAGATED_RISK = f"""
WITH RECURSIVE judged AS (
    SELECT {AUTHOR} AS author, course_id, created::DATE AS day, is_fraud
    FROM {FIRST_DELIVERIES} LEFT JOIN {LABELS} USING (review_id) WHERE author IS NOT NULL),
visits AS MATERIALIZED (SELECT DISTINCT author, course_id, day FROM judged),
passes AS (
    SELECT 0 AS pass, author, coalesce(avg(is_fraud::INT), 0) AS prior_risk, prior_risk AS risk
    FROM judged GROUP BY author
    UNION ALL
    SELECT pass + 1, author, prior_risk, prior_risk / 2 + avg(group_risk) / 2
    FROM (SELECT *, avg(risk) OVER (PARTITION BY course_id, day) AS group_risk
          FROM passes JOIN visits USING (author) WHERE pass < 10)
    GROUP BY pass, author, prior_risk)
SELECT author AS display_name, prior_risk, risk FROM passes WHERE pass = 10
"""
