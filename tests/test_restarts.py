"""Tests that streaming jobs match single-batch results across batches, restarts and replays."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from starledger.operators import sketches
from starledger.operators.feeds import union_feeds
from starledger.queries import screening_sql, streams_sql
from starledger.queries.streams import stream_frames_to_stats
from starledger.schemas import TABLE_SCHEMAS
from starledger.sources.serving import ParquetTables, default_tables
from starledger.sources.stored import LoadLog, StoredTable
from starledger.sources.tables import read_table, stream_files
from starledger.streaming import bursts, edits, windows
from starledger.streaming.job import await_queries
from starledger.streaming.verdicts import start_verdict_matching
from tests.support import (
    assert_same,
    write_stream_file,
    read_rows,
    run_sql,
    split,
    collect_sorted_values,
)


class RestartHarness:
    """Feeds tables to a streaming job in three ID-ordered batches, restarting it for each."""

    def __init__(self, spark, folder, data_dir, job):
        self.spark = spark
        self.folder = folder
        self.data_dir = data_dir
        self.job = job
        self.output = f"{folder}/output"

    def run(self, start_job, *table_names):
        table_names = table_names or ("reviews",)
        batches = {name: split(self.rows(name), 3) for name in table_names}
        for batch_idx in range(3):
            for name in table_names:
                write_stream_file(self.folder / name, name, batches[name][batch_idx])
            streams = [
                stream_files(self.spark, f"{self.folder}/{n}", TABLE_SCHEMAS[n])
                for n in table_names
            ]
            queries = start_job(*streams) or []
            await_queries(*(queries if isinstance(queries, list) else [queries]))
            if batch_idx == 1:
                self.lose_last_commits()

    def rows(self, table_name):
        return sorted(
            read_rows(self.data_dir, table_name),
            key=lambda row: next(iter(row.values())),
        )

    def lose_last_commits(self):
        """Delete each stage's last checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.job.state_root).rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def check(self, result_df, expected_sql):
        expected = run_sql(expected_sql, self.data_dir)
        assert_same(result_df.select(*expected.column_names), expected)

    def state(self, stage, schema, *key_columns):
        return self.job.state_table(self.spark, stage, schema, key_columns).read()


@pytest.fixture
def replay(spark, tmp_path, awkward_dir, job):
    return RestartHarness(spark, tmp_path, awkward_dir, job)


def test_daily_changelog(spark, replay, job):
    feed = windows.get_daily_feed_table(spark, replay.output)
    replay.run(lambda log: windows.start_daily_changelog(log, feed, job))
    replay.check(feed.read(), streams_sql.DAILY_CHANGELOG)


def test_edit_corrections(spark, replay, job):
    replay.run(lambda log: edits.start_edit_corrections(log, replay.output, job))
    replay.check(spark.read.parquet(replay.output), streams_sql.EDIT_CORRECTIONS)


def test_burst_screening_retains_only_last_hour_of_state(spark, replay, job):
    suspect_log = LoadLog(spark, replay.output, bursts.SUSPECT_RECORDS_SCHEMA)
    replay.run(lambda log: bursts.start_burst_screening(log, suspect_log, job))
    replay.check(suspect_log.read(), screening_sql.BURST_ARRIVALS)
    state_df = replay.state(
        "bursts", "record_id bigint, arrived_at timestamp", "record_id"
    )
    arrival_times = collect_sorted_values(state_df, "arrived_at")
    assert (
        arrival_times[-1][0] - arrival_times[0][0]
        <= timedelta(hours=1) + job.clock_slack
    )


def test_verdict_matching_evicts_expired_state(spark, replay, job):
    start_job = partial(start_verdict_matching, path=replay.output, job=job)
    replay.run(start_job, "reviews", "fraud_labels")
    replay.check(spark.read.parquet(replay.output), screening_sql.MATCHED_VERDICTS)
    key_columns = ("is_verdict", "id")
    state_row_count = replay.state(
        "verdict-matching", "is_verdict boolean, id bigint", *key_columns
    ).count()
    assert 0 < state_row_count < len(replay.rows("reviews")) / 3


def test_heavy_hitter_summary(spark, replay, job):
    summary = StoredTable(
        spark, replay.output, sketches.HEAVY_HITTER_SCHEMA, ["course_id"]
    )
    replay.run(lambda log: bursts.start_heavy_hitter_summary(log, summary, job))
    exact_sql = """SELECT course_id, count(*) AS records
        FROM reviews WHERE course_id IS NOT NULL GROUP BY ROLLUP (course_id)"""
    replay.check(summary.read(), exact_sql)
