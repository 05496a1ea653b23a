"""Parse the review API's JSON responses into typed reviews. All parsing runs in the JVM.

Each response body is parsed once into an array of JSON strings, then each result is parsed
separately. Only individual fields are read as variants, so duplicate or unknown keys are harmless
regardless of the session configuration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starledger.functions import json_values as json
from starledger.functions.sql import compute_once, aliased_columns
from starledger.operators.joins import lookup_join
from starledger.schemas import REVIEW_FIELDS
from starledger.scratch import materialize

PAGE_KEY = ("crawl_id", "page_no")
IS_SUCCESSFUL = "outcome = 'good'"
IS_ACCEPTED = "reason IS NULL"

# Matches a page's first result, or the placeholder row of an empty page.
IS_FIRST_IN_PAGE = "coalesce(position, 0) = 0"

# Oldest first: page 1 holds the newest reviews, and the order within a page is unreliable.
REPLAY_ORDER = ("crawl_id", "-bigint(page_no)", "unix_millis(created)", "position")

_RESPONSE_SCHEMA = """_fault string, members array<struct<
    count: variant, next: variant, previous: variant, results: array<string>, seal: string>>"""
_RESULT_SCHEMA = """id variant, title variant, content variant, rating variant,
    created variant, modified variant,
    user struct<title: variant, name: variant, display_name: variant>,
    course struct<id: variant, title: variant, url: variant>"""

# Validation checks in evaluation order, each mapped to its required fields.
_FIELD_CHECKS = {
    "id": ("review_id",),
    "rating": ("rating",),
    "created": ("created",),
    "modified": ("modified",),
    "user": ("user_title", "user_name", "user_display_name"),
    "course": ("course_id", "course_title", "course_url"),
}


def with_envelope(fetches: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, if successful, its counts, page links and ``results``.

    The outcome is ``no_reply``, ``http_error``, ``bad_body`` or ``good``. A valid body is a single
    complete JSON object with an integer ``count`` and a ``results`` array. Each result is returned
    as a JSON string.
    """
    # The parser ignores text after the first value. To detect it, wrap the body in an array that
    # must end with a sentinel: the body's MD5 digest, which the body itself cannot contain.
    wrapped_body = """'{"members":[' || body || ',{"seal":"' || md5(body) || '"}]}'"""
    parsed_response = json.parse_json(
        f"IF(http_status = 200, {wrapped_body}, NULL)", _RESPONSE_SCHEMA
    )
    is_well_formed = (
        "reply._fault IS NULL AND size(reply.members) = 2 "
        "AND get(reply.members, 1).seal = md5(body)"
    )
    payload = "get(reply.members, 0)"
    page_fields = compute_once(
        page_count=f"IF({is_well_formed}, {json.parse_integer(f'{payload}.count')}, NULL)",
        page_next=json.parse_string(f"{payload}.next"),
        page_previous=json.parse_string(f"{payload}.previous"),
        page_results=f"{payload}.results",
    )
    parsed_pages = fetches.selectExpr(
        "*", compute_once(reply=parsed_response)
    ).selectExpr("*", page_fields)
    is_valid = "page_count IS NOT NULL AND page_results IS NOT NULL"
    outcome_expr = f"""
        CASE
            WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN {is_valid} THEN 'good'
            ELSE 'bad_body'
        END
    """
    envelope_exprs = {
        "outcome": outcome_expr,
        "total_count": f"IF({is_valid}, page_count, NULL)",
        "next_url": f"IF({is_valid}, coalesce(page_next, ''), NULL)",
        "previous_url": f"IF({is_valid}, coalesce(page_previous, ''), NULL)",
        "result_count": f"IF({is_valid}, size(page_results), NULL)",
        "results": f"IF({is_valid}, {_restore_string_quotes('page_results')}, NULL)",
    }
    passthrough_cols = [name for name in fetches.columns if name not in envelope_exprs]
    return parsed_pages.selectExpr(
        *passthrough_cols,
        *(f"{expr} AS {name}" for name, expr in envelope_exprs.items()),
    )


def _restore_string_quotes(results: str) -> str:
    """Build an expression that restores the quotes the parser strips from string-valued results.

    Only pages that may contain such a result are parsed a second time to check.
    """
    has_object_like_string = r"""body RLIKE r'"(\{|\\u007[bB])'"""
    needs_reparse = f"exists({results}, result -> NOT startswith(result, '{{')) OR {has_object_like_string}"
    marked_results = (
        json.parse_json(json.mark_strings("body"), "`~results` array<string>")
        + ".`~results`"
    )
    quoted_result = (
        "IF(startswith(mark, '~'), to_json(CAST(result AS VARIANT)), result)"
    )
    restored_results = f"zip_with({results}, nvl({marked_results}, array()), (result, mark) -> {quoted_result})"
    return f"IF({needs_reparse}, {restored_results}, {results})"


def get_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return all successful responses with their ``results``, including duplicate pages."""
    successful_fetches = with_envelope(fetches.where("http_status = 200")).where(
        IS_SUCCESSFUL
    )
    return successful_fetches.selectExpr(
        *PAGE_KEY, "fetch_id", "total_count", "result_count", "results"
    )


def keep_first_response_per_page(
    df: DataFrame, first_row_filter: str = "true"
) -> DataFrame:
    """Deduplicate responses, keeping the rows of the first one for each crawl and page.

    Duplicates are identified by id alone. The input is materialized once and is not shuffled as
    long as the duplicate fetch ids are few enough to broadcast. Only pages with multiple responses
    are looked up. If a response has many rows, ``first_row_filter`` should select one of them.
    """
    df = materialize(df)
    responses = df.where(first_row_filter).select(*PAGE_KEY, "fetch_id")
    id_ranges = responses.groupBy(*PAGE_KEY).agg(
        *aliased_columns(first_id="min(fetch_id)", last_id="max(fetch_id)")
    )
    first_ids = materialize(id_ranges.where("first_id < last_id").drop("last_id"))
    duplicate_ids = (
        lookup_join(responses, first_ids, PAGE_KEY)
        .where("fetch_id > first_id")
        .select("fetch_id")
    )
    return df.join(materialize(duplicate_ids.distinct()), "fetch_id", "left_anti")


def good_pages(
    fetches: DataFrame, transform: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return the first successful response for each crawl and page, optionally transformed.

    ``transform`` runs before deduplication to reduce the data written and joined. It must keep at
    least one row per response, including the page key and ``fetch_id``.
    """
    successful_fetches = get_successful_fetches(fetches)
    return keep_first_response_per_page(
        transform(successful_fetches) if transform else successful_fetches
    )


def explode_results(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode pages into one row per result, with a zero-based ``position`` and JSON ``result``.

    With ``keep_empty``, an empty page produces one row with a null position.
    """
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    return pages.selectExpr(
        *PAGE_KEY, "fetch_id", f"{explode_func}(results) AS (position, result)"
    )


def result_ids() -> str:
    """Build an expression for the array of integer ids, quoted or not, in a page's results."""
    raw_ids = (
        f"transform(results, result -> {json.parse_json('result', 'id variant')}.id)"
    )
    return f"array_compact(transform({raw_ids}, id -> {json.parse_id('id')}))"


def validate_results(
    pages: DataFrame, title_field: str = "content", keep_empty: bool = False
) -> DataFrame:
    """Flatten results into review fields, setting ``reason`` and ``raw_json`` on rejected rows.

    An invalid result does not invalidate its page. The review log has always stored the content in
    ``title``; pass ``title_field="title"`` to use the author's actual title.
    """
    if title_field not in ("title", "content"):
        raise ValueError("title_field must be 'title' or 'content'.")
    parsed_result = compute_once(sent=json.parse_json("result", _RESULT_SCHEMA))
    review_fields = compute_once(
        is_object="startswith(result, '{') IS TRUE",
        review_id=json.parse_id("sent.id"),
        title=json.parse_string(f"sent.{title_field}"),
        content=json.parse_string("sent.content"),
        rating=json.parse_decimal_text("sent.rating"),
        created=json.parse_iso_timestamp("string(sent.created)"),
        modified=json.parse_iso_timestamp("string(sent.modified)"),
        user_title=json.parse_string("sent.user.title"),
        user_name=json.parse_string("sent.user.name"),
        user_display_name=json.parse_string("sent.user.display_name"),
        course_id=json.parse_id("sent.course.id"),
        course_title=json.parse_string("sent.course.title"),
        course_url=json.parse_string("sent.course.url"),
    )
    typed_results = (
        explode_results(pages, keep_empty)
        .selectExpr("*", parsed_result)
        .selectExpr("*", review_fields)
    )
    failure_clauses = " ".join(
        f"WHEN {' OR '.join(f'{field} IS NULL' for field in fields)} THEN '{check}'"
        for check, fields in _FIELD_CHECKS.items()
    )
    reason_expr = f"CASE WHEN NOT is_object THEN 'not_object' {failure_clauses} END"
    return typed_results.selectExpr(
        *PAGE_KEY,
        "fetch_id",
        "position",
        *REVIEW_FIELDS,
        f"{reason_expr} AS reason",
        f"IF({reason_expr} IS NULL, NULL, coalesce(result, 'null')) AS raw_json",
    )


def profile_field_types(fetches: DataFrame) -> DataFrame:
    """Count occurrences of each JSON type per result field, including user and course fields."""
    map_schema = "map<string, string>"
    nested_map = json.parse_json(
        "IF(key IN ('~user', '~course') AND value LIKE '{%', value, NULL)", map_schema
    )
    nested_fields = f"""transform(map_entries({nested_map}), member -> struct(
        concat(key, '.', substr(member.key, 2)) AS path, member.value AS marked))"""
    top_level_field = "array(struct(key AS path, value AS marked))"
    agg_exprs = aliased_columns(
        occurrences="count(*)",
        first_fetch_id="min(fetch_id)",
        last_fetch_id="max(fetch_id)",
    )
    return (
        get_successful_fetches(fetches)
        .selectExpr("fetch_id", "explode(results) AS result")
        .where("startswith(result, '{')")
        .selectExpr(
            "fetch_id",
            f"explode({json.parse_json(json.mark_strings('result'), map_schema)})",
        )
        .selectExpr(
            "fetch_id",
            f"inline(concat({top_level_field}, coalesce({nested_fields}, array())))",
        )
        .groupBy(
            *aliased_columns(
                field_path="substr(path, 2)", json_type=json.infer_marked_type("marked")
            )
        )
        .agg(*agg_exprs)
    )
