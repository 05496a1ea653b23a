"""DuckDB SQL fragments shared by the reference queries.

The queries are deliberately simple, with windows and joins that would not scale, and they share
no code with the Spark operators. All timestamps are timezone-naive UTC.
"""

NOW = "TIMESTAMP '2025-06-30 12:00:00'"
EPOCH = "TIMESTAMP '1970-01-01'"
IN_CURRENT_WINDOW = (
    "(created >= TIMESTAMP '2025-04-01' AND created < TIMESTAMP '2025-07-01')"
)


def in_utc(table: str, *timestamp_cols: str) -> str:
    """Return a subquery with ``timestamp_cols`` as naive UTC, regardless of session time zone."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({col})) AS {col}" for col in timestamp_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


LOG = in_utc("reviews", "arrived_at", "created", "modified")

COUNTABLE = f"""(
    SELECT * FROM {LOG}
    WHERE review_id IS NOT NULL AND course_id IS NOT NULL AND created IS NOT NULL
      AND regexp_full_match(rating, '-?[0-9]+([.][0-9]+)?'))"""

NON_RETRACTIONS = f"(SELECT * FROM {COUNTABLE} WHERE rating NOT LIKE '-%')"

FIRST_DELIVERIES = f"""(
    SELECT * FROM {NON_RETRACTIONS}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY record_id) = 1)"""

LABELS = """(
    SELECT review_id, arg_max(is_fraud, label_id) AS is_fraud
    FROM fraud_labels WHERE is_fraud IS NOT NULL GROUP BY review_id)"""

AUTHOR = "nullif(nullif(reviewer.display_name, ''), 'Anonymous Learner')"

IS_COMPLETE = """(
    review_id IS NOT NULL AND rating IS NOT NULL AND created IS NOT NULL AND modified IS NOT NULL
    AND reviewer.title IS NOT NULL AND reviewer.name IS NOT NULL
    AND reviewer.display_name IS NOT NULL
    AND course_id IS NOT NULL AND course.title IS NOT NULL AND course.url IS NOT NULL)"""

WEIGHT = "CASE WHEN rating LIKE '-%' THEN -1 ELSE 1 END"
RATING_VALUE = "TRY_CAST(rating AS DOUBLE)"

STAR_TEXTS = {
    "count_five_stars": "'5.0'",
    "count_four_stars": "'4.0', '4.5'",
    "count_three_stars": "'3.0', '3.5'",
    "count_two_stars": "'2.0', '2.5'",
    "count_one_star": "'1.0', '1.5'",
    "count_zero_star": "'0.5'",
}
COUNT_COLUMNS = ("count_reviews", *STAR_TEXTS)


def signed_count(clause: str = "") -> str:
    """Return SQL for the sum of the weights, with an optional ``FILTER`` or ``OVER`` clause."""
    return f"coalesce(sum({WEIGHT}) {clause}, 0)::BIGINT"


def signed_sum(clause: str = "") -> str:
    """Return SQL for the sum of the signed ratings."""
    return f"coalesce(sum({RATING_VALUE}) {clause}, 0)"


def average(clause: str = "") -> str:
    """Return SQL for the signed sum divided by the signed count."""
    return f"{signed_sum(clause)} / nullif({signed_count(clause)}, 0)"


def average_and_counts(clause: str = "") -> str:
    """Return the select list from ``average_rating`` through ``count_zero_star``."""
    star_counts = ", ".join(
        f"coalesce(sum(IF(ltrim(rating, '-') IN ({ratings}), {WEIGHT}, 0)) {clause}, 0)::BIGINT {col}"
        for col, ratings in STAR_TEXTS.items()
    )
    return f"{average(clause)} AS average_rating, {signed_count(clause)} AS count_reviews, {star_counts}"


def stats_select_list(
    clause: str = "",
    title_expr: str = "arg_max_null(course.title, record_id)",
    time_expr: str = "max(created)",
) -> str:
    """Return the select list for the statistics columns that follow ``course_id``."""
    return f"""
        {title_expr} AS course_title, {average_and_counts(clause)},
        greatest({time_expr}, {EPOCH}) AS last_review_time, {signed_sum(clause)} AS sum_rating"""


def stats_per_course(relation: str) -> str:
    """Return a query for per-course statistics over ``relation``."""
    return f"SELECT course_id, {stats_select_list()} FROM {relation} GROUP BY course_id"


def stats_per_feed(relation: str) -> str:
    """Return a query for per-course lifetime and recent statistics over ``relation``."""
    return f"""
        WITH covered AS MATERIALIZED (SELECT * FROM {relation})
        SELECT 'long-term-stats' AS feed, * FROM ({stats_per_course("covered")})
        UNION ALL
        SELECT 'recent-stats', * FROM ({stats_per_course(f"covered WHERE {IN_CURRENT_WINDOW}")})"""


def _encode_varint(expr: str) -> str:
    zigzag = f"IF({expr} < 0, -2 * {expr}::HUGEINT - 1, 2 * {expr}::HUGEINT)::UBIGINT"
    return f"""[array_to_string([
        printf('%02x', ((z >> bit::UBIGINT) & 127)::INT + IF(z >> bit::UBIGINT > 127, 128, 0))
        FOR bit IN range(0, length(bin(z)), 7)], '') FOR z IN [{zigzag}]][1]"""


def _encode_string(expr: str) -> str:
    return f"{_encode_varint(f'strlen({expr})')} || lower(hex({expr}))"


# The Avro binary review record in hex; null if a required field is null.
RECORD_HEX = f"""IF({IS_COMPLETE},
    {_encode_varint("review_id")}
    || IF(title IS NULL, '00', '02' || {_encode_string("title")})
    || IF(content IS NULL, '00', '02' || {_encode_string("content")})
    || {_encode_string("rating")}
    || {_encode_varint("epoch_ms(date_trunc('millisecond', created))")}
    || {_encode_varint("epoch_ms(date_trunc('millisecond', modified))")}
    || {_encode_string("reviewer.title")} || {_encode_string("reviewer.name")} || {_encode_string("reviewer.display_name")}
    || {_encode_varint("course_id")} || {_encode_string("course.title")} || {_encode_string("course.url")}, NULL)"""


def _murmur_multiply(expr: str) -> str:
    return f"({expr} * 1540483477::BIGINT % 4294967296)"


def _parse_little_endian(hex_expr: str) -> str:
    return f"('0x0' || {hex_expr}[7:8] || {hex_expr}[5:6] || {hex_expr}[3:4] || {hex_expr}[1:2])::BIGINT"


def with_bucket(relation: str) -> str:
    """Return a subquery that adds a MurmurHash2 ``bucket`` and ``is_valid`` to ``relation``."""
    return f"""(
    WITH encoded AS MATERIALIZED (
        SELECT *, 'c301618c5ef5fee6b110' || {RECORD_HEX} AS digits FROM {relation}),
    split AS MATERIALIZED (
        SELECT *, right(digits, length(digits) % 8) AS tail,
            [{_murmur_multiply(_parse_little_endian("word"))}
             FOR word IN regexp_extract_all(digits, '.{{8}}')] AS words
        FROM encoded),
    folded AS MATERIALIZED (
        SELECT *, list_reduce(
            list_prepend(xor(2538058380, length(digits) // 2),
                         [{_murmur_multiply("xor(k, k >> 24)")} FOR k IN words]),
            lambda h, k: xor({_murmur_multiply("h")}, k)) AS body
        FROM split),
    ended AS (
        SELECT *, IF(tail = '', body, {_murmur_multiply(f"xor(body, {_parse_little_endian('tail')})")}) AS h1
        FROM folded),
    mixed AS (SELECT *, {_murmur_multiply("xor(h1, h1 >> 13)")} AS h2 FROM ended)
    SELECT * EXCLUDE (digits, tail, words, body, h1, h2),
        ((xor(h2, h2 >> 15) & 2147483647) % 100)::INT AS bucket,
        coalesce(bucket >= 5, false) AS is_valid
    FROM mixed)"""
