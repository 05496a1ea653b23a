"""Approximate aggregations using mergeable sketches, which avoid collecting a group's values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from starledger.functions.clock import (
    RECENT_WINDOWS,
    epoch_day,
    epoch_day_to_timestamp,
    millis_between,
    utc_month,
)
from starledger.functions.records import AUTHOR, HAS_PLAUSIBLE_TIME
from starledger.functions.sql import aliased_columns

# HyperLogLog sketches of 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Five ids per 64-bit word, each setting five bits, keep the false positive rate under 1%.
IDS_PER_WORD = 5
BITS_PER_ID = 5

# With this many counters, a course's count is underestimated by at most 0.1% of all records.
HEAVY_HITTER_COUNTERS = 1000

# The row with a null course_id holds the exact total record count.
HEAVY_HITTER_SCHEMA = "course_id bigint, records bigint"

_AUTHOR_SKETCH = f"hll_sketch_agg({AUTHOR}, {SKETCH_BITS})"


def estimate_course_authors(review_log: DataFrame) -> DataFrame:
    """Count records with a named author and estimate the distinct author names per course."""
    agg_exprs = aliased_columns(
        records="count(*)", reviewers_estimate=f"hll_sketch_estimate({_AUTHOR_SKETCH})"
    )
    authored_records = review_log.where(
        f"course_id IS NOT NULL AND {AUTHOR} IS NOT NULL"
    )
    return authored_records.groupBy("course_id").agg(*agg_exprs)


def build_daily_author_sketches(review_log: DataFrame) -> DataFrame:
    """Count named-author records and build an author HLL sketch per UTC day of ``created``."""
    return (
        review_log.where(f"created IS NOT NULL AND {AUTHOR} IS NOT NULL")
        .groupBy(*aliased_columns(day=epoch_day("created")))
        .agg(*aliased_columns(records="count(*)", authors=_AUTHOR_SKETCH))
    )


def estimate_window_authors(
    daily_sketches: DataFrame, window_days: int = RECENT_WINDOWS.size_days
) -> DataFrame:
    """Estimate distinct author names per daily hopping window by merging the daily sketches."""
    agg_exprs = aliased_columns(
        records="sum(records)",
        reviewers_estimate="hll_sketch_estimate(hll_union_agg(authors))",
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(day - {window_days - 1}, day)) AS start_day"
        )
        .groupBy(*aliased_columns(window_start=epoch_day_to_timestamp("start_day")))
        .agg(*agg_exprs)
    )


def estimate_arrival_delays(review_log: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of ingestion lag per arrival month."""
    delay_ms = millis_between("created", "arrived_at")
    quantiles = (
        f"percentile_approx({delay_ms}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    agg_exprs = aliased_columns(
        records="count(*)",
        p50_ms=f"{quantiles}[0]",
        p90_ms=f"{quantiles}[1]",
        p99_ms=f"{quantiles}[2]",
        max_delay_ms=f"max({delay_ms})",
    )
    by_month = review_log.where(HAS_PLAUSIBLE_TIME).groupBy(
        *aliased_columns(arrival_month=utc_month("arrived_at"))
    )
    return by_month.agg(*agg_exprs)


def build_bloom_filter(review_log: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the log's review ids as a table of 64-bit words.

    All bits for an id are in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
    Filters", 2007), so a lookup is an equi-join and the filter need not fit on one machine.
    """
    review_ids = review_log.where("review_id IS NOT NULL").select("review_id")
    num_words = (
        review_ids.selectExpr("approx_count_distinct(review_id)").first()[0]
        // IDS_PER_WORD
        + 1
    )
    return (
        review_ids.select(*_bloom_filter_position(num_words))
        .groupBy("word")
        .agg(*aliased_columns(bits="bit_or(mask)", words=f"{num_words}L"))
    )


def with_maybe_seen(reviews: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, which is false only if ``review_id`` is definitely not in the filter."""
    size_row = bloom_filter.select("words").first()
    return (
        reviews.select("*", *_bloom_filter_position(size_row.words if size_row else 1))
        .join(bloom_filter, "word", "left")
        .selectExpr(*reviews.columns, "(bits & mask) <=> mask AS maybe_seen")
    )


def update_heavy_hitter_summary(
    summary: DataFrame, review_log: DataFrame, num_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Merge new records into a Misra-Gries summary of at most ``num_counters`` courses.

    All counters are decremented by the largest evicted count, which keeps the error below
    1 / ``num_counters`` of all records regardless of batching (Agarwal et al., "Mergeable
    Summaries", 2012).
    """
    batch_counts = (
        review_log.where("course_id IS NOT NULL")
        .rollup("course_id")
        .agg(*aliased_columns(records="count(*)"))
    )
    row_limit = num_counters + 2
    top_counts = (
        summary.unionByName(batch_counts)
        .groupBy("course_id")
        .agg(*aliased_columns(records="sum(records)"))
        .orderBy(desc("records"), "course_id")
        .limit(row_limit)
    )
    # This unpartitioned window is safe because the limit above bounds its size.
    decrement_expr = f"IF(count(*) OVER () = {row_limit}, min(records) OVER (), 0)"
    adjusted_count_expr = (
        f"records - IF(course_id IS NULL, 0, {decrement_expr}) AS records"
    )
    return top_counts.selectExpr("course_id", adjusted_count_expr).where("records > 0")


def get_heavy_hitter_courses(
    summary: DataFrame,
    min_share: float = 0.01,
    num_counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Return all courses with at least ``min_share`` of records, and possibly some just below."""
    total_expr = "max(IF(course_id IS NULL, records, NULL)) OVER () AS total_records"
    return summary.selectExpr(
        "course_id", "records AS records_estimate", total_expr
    ).where(
        f"course_id IS NOT NULL AND records_estimate >= total_records * {min_share - 1 / num_counters}D"
    )


def _bloom_filter_position(num_words: int) -> list[Column]:
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64(review_id, {salt}) & 63))"
        for salt in range(BITS_PER_ID)
    )
    return aliased_columns(
        word=f"pmod(xxhash64(review_id), {num_words}L)", mask=" | ".join(bit_exprs)
    )
