"""Tests for the serving tables and the jobs that write to them."""

import threading
import time
from functools import partial

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from starledger.operators.feeds import get_latest_messages
from starledger.plans.backfill import backfill
from starledger.queries import serving_sql
from starledger.schemas import FEEDS
from starledger.session import default_settings
from starledger.sources import serving
from starledger.sources.tables import read_table
from tests.support import (
    NOW,
    assert_same,
    make_df,
    run_sql,
    make_statistic,
    collect_sorted_values,
)


def make_message(update_id, course_id, count, **fields):
    statistic = make_statistic(course_id, count, 4 * count, **fields)
    return {
        "update_id": update_id,
        "feed": "recent-stats",
        "published_at": NOW,
        **statistic,
    }


@pytest.mark.parametrize("open_tables", [serving.default_tables, serving.ParquetTables])
def test_upsert_ignores_stale_messages(spark, tmp_path, open_tables):
    tables = open_tables(spark, str(tmp_path))
    assert tables.read().count() == 0
    first_batch = [
        make_message(5, 1, 0, average_rating=float("nan"), course_title=None),
        make_message(1, -2, 1),
    ]
    second_batch = [
        make_message(4, 1, 9),
        make_message(2, -2, 2, course_title="é" * 40_000),
    ]
    for batch in (first_batch, second_batch, first_batch):
        tables.upsert(get_latest_messages(make_df(spark, "stats_updates", batch)))
    columns = ("course_id", "count_reviews", "average_rating", "course_title")
    actual = collect_sorted_values(tables.read(), *columns)
    assert actual == [(-2, 2, 4.0, "é" * 40_000), (1, 0, None, None)]


def test_upsert_deduplicates_rows_staged_by_retried_task(spark, tmp_path, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(*args):
        original_jdbc(*args)
        original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    tables = serving.default_tables(spark, str(tmp_path))
    tables.upsert(
        make_df(spark, "stats_updates", [make_message(1, 1, 3), make_message(2, 2, 4)])
    )
    assert collect_sorted_values(tables.read(), "course_id", "count_reviews") == [
        (1, 3),
        (2, 4),
    ]


def test_postgres_statements_upsert_by_update_id():
    """Run against DuckDB, which supports the same ``ON CONFLICT`` syntax and needs no server."""
    columns = serving.column_definitions(postgres=True)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE staged ({serving.staging_definitions(postgres=True)})"
        )
        for feed in FEEDS:
            connection.execute(
                f'CREATE TABLE "{feed}" ({columns}, PRIMARY KEY (course_id))'
            )
        connection.execute("""
            INSERT INTO "recent-stats" (course_id, update_id) VALUES (1, 5), (2, 5);
            INSERT INTO staged (feed, course_id, update_id)
            VALUES ('recent-stats', 1, 4), ('recent-stats', 2, 6), ('recent-stats', 3, 1),
                   ('long-term-stats', 4, 1)""")
        for statement in serving.build_upsert_statements(
            "staged", dict(zip(FEEDS, FEEDS)), True
        ):
            connection.execute(statement)
        result = connection.sql(
            'SELECT course_id, update_id FROM "recent-stats" ORDER BY 1'
        )
        assert result.fetchall() == [(1, 5), (2, 6), (3, 1)]


def test_runs_sharing_a_database_use_isolated_tables(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/shared;create=true"
    with default_settings(spark, {serving.DATABASE_URL_SETTING: url}):
        tables, same_run_tables, other_run_tables = (
            serving.default_tables(spark, run) for run in ("one", "one", "other")
        )
    tables.upsert(make_df(spark, "stats_updates", [make_message(1, 1, 3)]))
    assert (same_run_tables.read().count(), other_run_tables.read().count()) == (1, 0)


def test_database_url_is_required_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(serving, "is_local", lambda _: False)
    with pytest.raises(ValueError, match=serving.DATABASE_URL_SETTING):
        serving.default_tables(spark, str(tmp_path))


@pytest.fixture
def as_cluster(monkeypatch):
    monkeypatch.setattr(serving, "is_local", lambda _: False)


def test_available_database_is_preferred_over_parquet(spark, tmp_path, monkeypatch):
    open_tables = partial(
        serving.default_tables, spark, str(tmp_path), allow_parquet=True
    )
    assert isinstance(open_tables(), serving.DatabaseTables)
    monkeypatch.setattr(serving, "is_local", lambda _: False)
    with default_settings(
        spark, {serving.DATABASE_URL_SETTING: f"jdbc:derby:{tmp_path}/named"}
    ):
        assert isinstance(open_tables(), serving.DatabaseTables)


def test_parquet_fallback_is_logged_with_output_path(
    spark, tmp_path, as_cluster, caplog
):
    tables = serving.default_tables(spark, str(tmp_path), allow_parquet=True)
    assert isinstance(tables, serving.ParquetTables)
    assert serving.DATABASE_URL_SETTING in caplog.text and str(tmp_path) in caplog.text


def test_backfill_into_parquet_is_idempotent(spark, tmp_path, awkward_dir, as_cluster):
    fetches_df = read_table(spark, awkward_dir, "api_fetches")
    for batch_df in (fetches_df.where("crawl_id < 3"), fetches_df, fetches_df):
        tables = serving.default_tables(
            spark, f"{tmp_path}/serving", allow_parquet=True
        )
        backfill(batch_df, f"{tmp_path}/backfill", tables, NOW)
    assert_same(tables.read(), run_sql(serving_sql.SERVED_FROM_PAGES, awkward_dir))


@pytest.mark.parametrize("open_tables", [serving.default_tables, serving.ParquetTables])
def test_serves_exactly_the_configured_feeds(spark, tmp_path, open_tables):
    configured_feeds = ["""it's "odd"/1; --""", "a_b"]
    open_tables(spark, str(tmp_path), feeds=["a-b"]).read()
    tables = open_tables(spark, str(tmp_path), feeds=configured_feeds)
    messages = [
        make_message(1, 1, 3) | {"feed": feed}
        for feed in [*configured_feeds, "recent-stats"]
    ]
    tables.upsert(make_df(spark, "stats_updates", messages))
    assert collect_sorted_values(tables.read(), "feed", "count_reviews") == [
        (f, 3) for f in sorted(configured_feeds)
    ]


def test_backfill_is_idempotent(spark, tmp_path, awkward_dir):
    fetches_df = read_table(spark, awkward_dir, "api_fetches")
    tables = serving.default_tables(spark, f"{tmp_path}/serving")
    for batch_df in (fetches_df.where("crawl_id < 3"), fetches_df, fetches_df):
        backfill(batch_df, f"{tmp_path}/backfill", tables, NOW)
    assert_same(tables.read(), run_sql(serving_sql.SERVED_FROM_PAGES, awkward_dir))
