"""Tests that loads are idempotent and maintained tables are independent of input batching."""

import pytest

from starledger.operators import moderation, stats
from starledger.plans import maintained
from starledger.queries import crawling_sql, records_sql, serving_sql, statistics_sql
from starledger.schemas import STATISTIC_COLUMNS
from starledger.sources.stored import LoadLog, StoredTable, format_load_name
from starledger.sources.tables import read_table
from tests.support import (
    NOW,
    assert_same,
    make_df,
    make_review_log,
    make_record,
    run_sql,
    collect_sorted_values,
)

KEY_VALUE_SCHEMA = "key bigint, value bigint"

BATCH_FILTERS = {
    "a": "record_id < 900",
    "b": "record_id BETWEEN 900 AND 2999",
    "c": "record_id >= 3000",
}


def make_key_value_df(spark, start, end, value):
    return spark.range(start, end).selectExpr("id AS key", f"{value}L AS value")


def assert_table_matches_sql(table, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert_same(table.read().select(*expected.column_names), expected)


def test_load_log_excludes_failed_and_duplicate_loads(spark, tmp_path):
    load_log = LoadLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "id AS key", "IF(id = 7, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        load_log.append("first", failing_df)
    assert load_log.read().count() == 0
    assert load_log.append("first", make_key_value_df(spark, 0, 2, 1))
    assert not load_log.append("first", make_key_value_df(spark, 0, 9, 2))
    assert collect_sorted_values(load_log.read(), "*") == [(0, 1), (1, 1)]


def test_load_numbering_continues_when_earlier_loads_are_missing(spark, tmp_path):
    load_log = LoadLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    load_log.append(format_load_name(1), make_key_value_df(spark, 0, 1, 1))
    assert load_log.next_load() == format_load_name(2)


def test_append_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="load name"):
        LoadLog(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            "../elsewhere", make_key_value_df(spark, 0, 1, 1)
        )


def test_table_matches_reference_dict_across_upserts_deletes_and_compaction(
    spark, tmp_path
):
    table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], rewrite_every=3, history=False
    )
    expected = {}
    for step in range(8):
        updates_df = make_key_value_df(spark, step, step + 3, step)
        for _ in range(2):
            table.upsert(f"load-{step}", updates_df, forget=f"key % 5 = {step % 5}")
        expected |= dict.fromkeys(range(step, step + 3), step)
        expected = {
            key: value for key, value in expected.items() if key % 5 != step % 5
        }
        assert collect_sorted_values(table.read(), "*") == sorted(expected.items())


def test_table_deletes_only_versions_written_by_same_instance(spark, tmp_path):
    for run, num_loads in (("earlier", 2), ("this", 4)):
        table = StoredTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["key"],
            rewrite_every=1,
            history=False,
        )
        for load_number in range(num_loads):
            table.replace(
                f"{run}-{load_number}", make_key_value_df(spark, 0, 1, load_number)
            )
    assert table.loads() == ["earlier-0", "earlier-1", "this-2", "this-3"]


def test_lifetime_table_applies_consecutive_loads_incrementally(
    spark, tmp_path, awkward_dir
):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    snapshot_df = read_table(spark, awkward_dir, "served_lifetime")
    for load_name in "abac":
        table = maintained.LifetimeTable(spark, str(tmp_path), snapshot_df)
        table.add(load_name, reviews_df.where(BATCH_FILTERS[load_name]))
    assert_table_matches_sql(table, statistics_sql.INCREMENTAL_STATS, awkward_dir)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(maintained.DailyTable, statistics_sql.DAILY_STATS, id="daily"),
        pytest.param(
            maintained.CurrentReviews, records_sql.CURRENT_REVIEWS, id="current"
        ),
    ],
)
def test_tables_accept_out_of_order_loads(
    spark, tmp_path, awkward_dir, kind, statement
):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    table = kind(spark, str(tmp_path))
    for load_name in "cacb":
        table.add(load_name, reviews_df.where(BATCH_FILTERS[load_name]))
    assert_table_matches_sql(table, statement, awkward_dir)


def test_merge_pages_is_idempotent(spark, tmp_path, awkward_dir):
    table = maintained.KnownReviews(
        spark, str(tmp_path), read_table(spark, awkward_dir, "reviews")
    )
    for load_name in ("monday", "tuesday"):
        table.merge_pages(load_name, read_table(spark, awkward_dir, "api_fetches"))
    assert_table_matches_sql(table, crawling_sql.MERGED_REVIEWS, awkward_dir)


def test_recent_table_refresh_is_idempotent(spark, tmp_path, awkward_dir):
    snapshot_df = read_table(spark, awkward_dir, "served_recent")
    for _ in range(2):
        table = maintained.RecentTable(spark, str(tmp_path), snapshot_df)
        table.refresh(read_table(spark, awkward_dir, "reviews"), NOW)
    assert_table_matches_sql(table, serving_sql.REFRESHED_RECENT, awkward_dir)


def test_fraudulent_review_is_retracted_once_and_restored_when_label_is_overturned(
    spark, tmp_path
):
    reviews_df = make_review_log(
        spark,
        [
            make_record(1, "5.0"),
            make_record(2, "5.0", review_id=1),
            make_record(3, "2.0"),
        ],
    )
    labels = [
        {"label_id": label_id, "review_id": 1, "is_fraud": is_fraud, "labeled_at": NOW}
        for label_id, is_fraud in enumerate([True, None, False])
    ]
    corrections = maintained.CorrectionFeed(spark, str(tmp_path))
    for num_labels in (1, 2):
        corrections.update(
            reviews_df, make_df(spark, "fraud_labels", labels[:num_labels])
        )
    assert collect_sorted_values(corrections.read(), "record_id", "rating") == [
        (1, "-5.0"),
        (2, "-5.0"),
    ]

    corrections.update(reviews_df, make_df(spark, "fraud_labels", labels))
    corrected_df = moderation.compute_corrected_stats(reviews_df, corrections.read())
    assert_same(
        corrected_df.select(*STATISTIC_COLUMNS),
        stats.compute_lifetime_stats(reviews_df),
    )
