"""Tests that screening rules are configurable and routing leaves records unchanged."""

import pytest
from pyspark.sql.functions import col
from starledger.plans import splitting
from starledger.schemas import REVIEW_LOG_SCHEMA
from starledger.sources.tables import read_table
from tests.support import (
    NOW,
    assert_same,
    make_review_log,
    make_record,
    collect_sorted_values,
)


def test_routes_full_records_by_first_matching_rule(spark, tmp_path):
    rows = [
        make_record(1, "1.0", content="Bad"),
        make_record(2, content="Good"),
        make_record(3, None),
    ]
    rules = {"low": col("rating") < "2", "worded": "content <> ''"}
    routed_df = splitting.write_branches(
        make_review_log(spark, rows), rules, f"{tmp_path}/out"
    )
    assert collect_sorted_values(routed_df, "record_id", "rules_matched") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
    for branch, row in zip(["low", "worded", "other"], rows):
        branch_df = spark.read.schema(REVIEW_LOG_SCHEMA).parquet(
            f"{tmp_path}/out/route={branch}"
        )
        assert_same(branch_df, [row])


def test_union_of_accepted_and_rejected_records_equals_input(
    spark, tmp_path, awkward_dir
):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    assert_same(
        splitting.write_validated(reviews_df, f"{tmp_path}/out").select(
            *reviews_df.columns
        ),
        reviews_df,
    )


def test_routing_with_metrics_leaves_records_unchanged(spark, tmp_path, awkward_dir):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    splitting.write_routes_with_metrics(reviews_df, f"{tmp_path}/out", NOW)
    assert_same(
        spark.read.parquet(f"{tmp_path}/out").select(*reviews_df.columns), reviews_df
    )
