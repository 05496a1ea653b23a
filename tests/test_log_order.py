"""Tests that streams follow log order, not file order, and late data never corrupts the output."""

import os
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from starledger.schemas import REVIEW_LOG_SCHEMA, FRAUD_LABELS_SCHEMA
from starledger.sources.stored import LoadLog, StoredTable
from starledger.sources.tables import stream_files
from starledger.streaming import bursts, edits, windows
from starledger.streaming.job import await_queries
from starledger.streaming.verdicts import start_verdict_matching
from tests.support import (
    DAY,
    NOW,
    write_stream_file,
    make_record,
    split,
    collect_sorted_values,
)

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
MIDNIGHT = NOW + 12 * HOUR


def daily(log, path, job):
    feed = windows.get_daily_feed_table(log.sparkSession, path)
    await_queries(windows.start_daily_changelog(log, feed, job))
    return feed.read()


def corrections(log, path, job):
    await_queries(edits.start_edit_corrections(log, path, job))
    return log.sparkSession.read.parquet(path)


def crowds(log, path, job):
    suspect_log = LoadLog(log.sparkSession, path, bursts.SUSPECT_RECORDS_SCHEMA)
    await_queries(bursts.start_burst_screening(log, suspect_log, job))
    return suspect_log.read()


@pytest.fixture
def run(spark, tmp_path, job):
    def append_and_run(stream_job, rows, **settings):
        write_stream_file(tmp_path / "log", "reviews", rows)
        log = stream_files(spark, f"{tmp_path}/log", REVIEW_LOG_SCHEMA)
        return stream_job(log, f"{tmp_path}/output", replace(job, **settings))

    return append_and_run


def loads(base_dir):
    return len(list((base_dir / "output").glob("load=*")))


def test_file_source_rejects_max_bytes_per_trigger(spark, tmp_path):
    with pytest.raises(ValueError, match="batch_bytes"):
        stream_files(spark, str(tmp_path), REVIEW_LOG_SCHEMA, maxBytesPerTrigger="1000")


def test_out_of_order_records_fail_stream_before_writing(run, tmp_path):
    run(corrections, [make_record(5)])
    with pytest.raises(StreamingQueryException, match="Record 4 came after record 5"):
        run(corrections, [make_record(4, source_partition=1)])
    assert loads(tmp_path) == 1


def test_per_partition_ordering_does_not_require_global_order(run):
    run(corrections, [make_record(5)], order_by_partition=True)
    assert (
        run(
            corrections, [make_record(4, source_partition=1)], order_by_partition=True
        ).count()
        == 2
    )


@pytest.mark.parametrize("stream_job", [crowds])
def test_late_record_after_state_eviction_fails_stream_before_writing(
    run, tmp_path, stream_job
):
    run(stream_job, [make_record(1, created=MIDNIGHT + 2 * HOUR)])
    with pytest.raises(StreamingQueryException, match="larger clock slack"):
        run(stream_job, [make_record(2, created=MIDNIGHT - MINUTE)])
    assert loads(tmp_path) == 1


def test_late_verdict_after_state_eviction_fails_stream(spark, run, tmp_path):
    def run_verdict_matching(log, path, job):
        verdict_stream = stream_files(
            spark, f"{tmp_path}/verdicts", FRAUD_LABELS_SCHEMA
        )
        await_queries(start_verdict_matching(log, verdict_stream, path, job))

    verdict = {"label_id": 1, "review_id": 1, "is_fraud": True, "labeled_at": NOW}
    write_stream_file(tmp_path / "verdicts", "fraud_labels", [verdict])
    run(
        run_verdict_matching,
        [make_record(1, created=NOW - 30 * DAY), make_record(2, created=NOW)],
    )
    late_verdict = verdict | {"label_id": 0, "labeled_at": NOW - 30 * DAY}
    write_stream_file(tmp_path / "verdicts", "fraud_labels", [late_verdict])
    with pytest.raises(StreamingQueryException, match="larger clock slack"):
        run(run_verdict_matching, [])
    assert loads(tmp_path) == 1


def test_daily_feed_keeps_one_message_per_day_regardless_of_arrival_order(run):
    run(daily, [make_record(3, created=NOW, course_title="Last")])
    run(daily, [make_record(1, created=NOW)])
    feed_df = run(daily, [make_record(2, created=NOW - 3 * DAY)])
    assert collect_sorted_values(
        feed_df, "publish_day", "count_reviews", "course_title"
    ) == [
        ((NOW - 3 * DAY).date(), 1, "Knots"),
        (NOW.date(), 3, "Last"),
    ]


def test_small_batch_does_not_shuffle_state(spark, tmp_path, capsys):
    state = StoredTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    state.replace(
        "all", spark.range(2_000_000).selectExpr("id", "xxhash64(id) AS value")
    )
    matched_df = state.matching(spark.range(3))
    assert len(matched_df.collect()) == 3
    matched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
