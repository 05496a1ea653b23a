"""Build features as token lists, which Spark hashes into fixed-size vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions.clock import epoch_day
from starledger.functions.records import AUTHOR
from starledger.functions.sql import aliased_columns
from starledger.operators.dedup import deduplicate_reviews
from starledger.operators.joins import lookup_join
from starledger.scratch import materialize

# Size of every model's coefficient vector, regardless of vocabulary size.
HASHED_FEATURES = 2**15

# Each day's review count is compared with a baseline of this many days before and after it.
BASELINE_DAYS = 14

DAY = f"{epoch_day('created')} AS day"

WORDS = r"regexp_extract_all(lower(coalesce(content, '')), r'[\p{L}\p{M}\p{N}]+|[!?\p{So}]', 0)"

# Unigrams and bigrams of the full text. Requires a ``words`` column.
TERMS = """concat(
    words,
    array_compact(transform(words, (word, place) -> concat(word, ' ', get(words, place + 1)))))
"""

HAS_SHOUTING = r"coalesce(content RLIKE r'\p{Lu}{4}|!!', false)"


def log_bucket(expr: str) -> str:
    """Return SQL that buckets ``expr`` on a log2 scale. All negative values go to bucket -1."""
    return f"IF({expr} < 0, -1, int(log2(1 + greatest({expr}, 0))))"


def feature_tokens(**feature_exprs: str) -> str:
    """Return SQL for an array with one ``name=value`` token per feature."""
    token_exprs = (
        f"concat('{name}=', coalesce(string({expr}), ''))"
        for name, expr in feature_exprs.items()
    )
    return f"array({', '.join(token_exprs)})"


# Features derived only from a record's own columns.
RECORD_FEATURES = {
    "rating": "rating",
    "length": log_bucket("length(coalesce(content, ''))"),
    "rated_with_text": "concat(rating, '/', string(coalesce(content, '') <> ''))",
    "shouted": HAS_SHOUTING,
    "edited": "modified <> created",
    "delay": log_bucket("unix_seconds(arrived_at) - unix_seconds(created)"),
}


def build_review_context(review_log: DataFrame) -> DataFrame:
    """Deduplicate reviews and enrich them with course, day and author statistics.

    ``peers`` counts the other reviews with the same course, day and rating. ``lift`` compares that
    count with the course's daily average for the rating over the surrounding days. ``author_lift``
    is the mean lift of the author's other reviews.
    """
    review_columns = (
        "course_id",
        "rating",
        "content",
        "created",
        "modified",
        "arrived_at",
    )
    reviews = materialize(
        deduplicate_reviews(review_log, *review_columns, f"{AUTHOR} AS author", DAY)
    )
    group_keys = ["course_id", "day", "rating"]
    baseline_window = (
        "OVER (PARTITION BY course_id, rating ORDER BY day "
        f"RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND {BASELINE_DAYS} FOLLOWING)"
    )
    baseline_expr = f"(sum(size) {baseline_window} - size) / {2 * BASELINE_DAYS}"
    peer_stats = (
        reviews.groupBy(*group_keys)
        .agg(*aliased_columns(size="count(*)"))
        .selectExpr(
            *group_keys,
            "size - 1 AS peers",
            f"(size - 1) / (1 + {baseline_expr}) AS lift",
        )
    )
    enriched = lookup_join(reviews, peer_stats, group_keys)
    author_stats = (
        enriched.where("author IS NOT NULL")
        .groupBy("author")
        .agg(*aliased_columns(author_reviews="count(*)", total_lift="sum(lift)"))
    )
    return lookup_join(enriched, author_stats, ["author"], "left").selectExpr(
        *enriched.columns,
        "author_reviews",
        "try_divide(greatest(total_lift - lift, 0), author_reviews - 1) AS author_lift",
    )
