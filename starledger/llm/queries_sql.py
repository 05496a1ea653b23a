"""DuckDB reference SQL for the corpus queries expressible in SQL. Tests compare the results."""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, unnest(range(len(split))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER next AS last_line,
        [content, lead(content) OVER next, lead(content, 2) OVER next] AS passage
    FROM filled WINDOW next AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS is_lost
    FROM later
), rejoined AS (
    SELECT doc_id, count(is_lost) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_lost IS NULL), '') AS text,
        coalesce(string_agg(number::VARCHAR, ',' ORDER BY number) FILTER (is_lost), '') AS numbers
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rejoined.text, coalesce(n_removed, 0) AS n_removed,
    coalesce(numbers, '') AS removed_lines
FROM documents LEFT JOIN rejoined USING (doc_id)
"""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""
