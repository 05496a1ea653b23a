"""Join streams of moderator verdicts and review records, regardless of which arrives first.

Spark's stream-stream join can't split a skewed key and silently drops late rows. Each batch is
instead joined with a state table, which lets adaptive query execution handle the skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.clock import to_micros
from starledger.functions.sql import floor_div
from starledger.sources.stored import LoadLog, format_load_name
from starledger.sources.tables import OutOfOrderError
from starledger.streaming.job import Job

VERDICT_MATCH_WINDOW = timedelta(days=14)

MATCHED_VERDICTS_SCHEMA = """
    label_id bigint, record_id bigint, review_id bigint, course_id bigint,
    rating string, is_fraud boolean, delay_ms bigint
"""

# An event is either a record or a verdict, with its timestamp in epoch microseconds.
_EVENTS_SCHEMA = """
    is_verdict boolean, id bigint, review_id bigint, at bigint,
    course_id bigint, rating string, is_fraud boolean
"""


def start_verdict_matching(
    log: DataFrame,
    verdicts: DataFrame,
    path: str,
    job: Job,
    match_window: timedelta = VERDICT_MATCH_WINDOW,
) -> StreamingQuery:
    """Append each match of a non-null verdict and a record of its review within ``match_window``.

    The watermark is the slower stream's latest timestamp minus ``job.clock_slack``. A row is
    evicted from state once the watermark passes its match window. A row arriving behind the
    watermark could have missed evicted matches, so it fails the stream with ``OutOfOrderError``.
    """
    spark = log.sparkSession
    stage = "verdict-matching"
    window_micros = to_micros(match_window)
    sink = LoadLog(spark, path, MATCHED_VERDICTS_SCHEMA)
    state = job.state_table(spark, stage, _EVENTS_SCHEMA, ["is_verdict", "id"])

    def compute_watermark(events: DataFrame) -> int | None:
        max_times_df = events.selectExpr(
            "max(IF(is_verdict, at, NULL))", "max(IF(is_verdict, NULL, at))"
        )
        max_times = tuple(max_times_df.first())
        return (
            None if None in max_times else min(max_times) - to_micros(job.clock_slack)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_number():
            return
        previous_watermark = compute_watermark(state.read())
        if (
            previous_watermark is not None
            and not batch_df.where(f"at < {previous_watermark}L").isEmpty()
        ):
            raise OutOfOrderError(
                "A record or verdict is older than the rows that are still held for matching. "
                "Nothing was published for it. Start a new job with a larger clock slack."
            )
        load_name = format_load_name(batch_id)
        state_df = state.matching(batch_df.select("review_id"))
        new_matches = _pairs(
            batch_df, batch_df.unionByName(state_df), window_micros
        ).union(_pairs(state_df, batch_df, window_micros))
        sink.append(load_name, new_matches)
        watermark = compute_watermark(batch_df.unionByName(state.read()))
        state.upsert(
            load_name,
            batch_df,
            forget=(
                "false" if watermark is None else f"at < {watermark - window_micros}L"
            ),
        )

    record_events = log.selectExpr(
        "false AS is_verdict",
        "record_id AS id",
        "review_id",
        "unix_micros(arrived_at) AS at",
        "course_id",
        "rating",
    )
    verdict_events = verdicts.where("is_fraud IS NOT NULL").selectExpr(
        "true AS is_verdict",
        "label_id AS id",
        "review_id",
        "unix_micros(labeled_at) AS at",
        "is_fraud",
    )
    events = record_events.unionByName(verdict_events, allowMissingColumns=True).where(
        "review_id IS NOT NULL"
    )
    job.claim(spark, path)
    return job.each_batch(stage, events, process_batch)


def _pairs(records: DataFrame, verdicts: DataFrame, window_micros: int) -> DataFrame:
    """Range-join the record events in ``records`` with the verdict events in ``verdicts``.

    The join key includes a time bucket, so a review's rows are compared only with those in the
    same or an adjacent bucket.
    """
    time_bucket = floor_div("at", max(window_micros, 1))
    bucketed_verdicts = verdicts.where("is_verdict").selectExpr(
        "id AS label_id",
        "review_id",
        "is_fraud",
        "at AS labeled_at",
        f"explode(sequence({time_bucket} - 1, {time_bucket} + 1)) AS stretch",
    )
    return (
        records.where("NOT is_verdict")
        .selectExpr(
            "id", "review_id", "course_id", "rating", "at", f"{time_bucket} AS stretch"
        )
        .join(bucketed_verdicts, ["review_id", "stretch"])
        .where(f"abs(labeled_at - at) <= {window_micros}")
        .selectExpr(
            "label_id",
            "id AS record_id",
            "review_id",
            "course_id",
            "rating",
            "is_fraud",
            f"{floor_div('labeled_at - at', 1000)} AS delay_ms",
        )
    )
