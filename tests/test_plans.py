"""Tests for physical plan properties, which need explicit checks as they only matter at scale."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starledger import session
from starledger.operators.joins import lookup_join
from starledger.queries import crawling, screening, statistics
from starledger.scratch import materialize, working_tables
from starledger.session import default_settings
from starledger.sources.folders import read_parquet


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain_query(query):
        query(spark, str(samples / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_recent_stats_push_down_filters_and_avoid_window_expansion(plan_of):
    plan = plan_of(statistics.recent_stats)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created.*LessThan\(created", plan
    )
    assert "Expand" not in plan and "Generate" not in plan


@pytest.mark.parametrize(
    "query",
    [
        statistics.lifetime_stats,
        statistics.hopping_stats,
        statistics.ttl_stats,
        statistics.current_review_stats,
        statistics.lifetime_changelog,
    ],
)
def test_stats_prune_text_columns_and_avoid_joins(plan_of, query):
    plan = plan_of(query)
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas and not any(
        re.search("content|reviewer|url", schema) for schema in schemas
    )
    assert "Join" not in plan and "Python" not in plan


def test_pane_shuffle_omits_derivable_window_bounds(plan_of):
    plan = plan_of(statistics.hopping_stats)
    pane_shuffle_input, course_shuffle_input = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan
    )
    assert re.findall(r"\w+_start|stay", pane_shuffle_input) == ["last_start"]
    assert not re.search("_start|stay", course_shuffle_input)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_record_hash_udf_runs_once_before_any_shuffle(plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(statistics.course_rating_profile), re.MULTILINE
    )
    assert operators.count("ArrowEvalPython") == 1
    assert (
        operators.index("ArrowEvalPython")
        < operators.index("HashAggregate")
        < operators.index("Exchange")
    )


@pytest.mark.parametrize(
    "query", [screening.screen_reviews_text_hash, crawling.page_envelope]
)
def test_row_wise_queries_run_in_single_jvm_stage(plan_of, query):
    plan = plan_of(query)
    assert "Exchange" not in plan and "Python" not in plan


def test_filtering_successful_responses_does_not_reparse_json(plan_of):
    assert plan_of(crawling.page_field_drift).count('{"members":[') == 1


def test_changelog_shuffles_rows_once_by_slice(plan_of):
    plan = plan_of(statistics.lifetime_changelog)
    last_shuffle = re.findall(r"Arguments: (\w+)\(.*\[plan_id=", plan)[-1]
    assert last_shuffle == "shufflepartitionidpassthrough"
    assert "from_json" not in plan


def test_top_courses_apply_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(statistics.top_courses))


def test_lookup_join_allows_aqe_skew_split_between_aggregations(spark, capsys):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, id, 0) key", "hash(id) value"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").sum("value", "count")
        result_df.collect()
        result_df.explain()
        return "skew=true" in capsys.readouterr().out

    with default_settings(spark, skew_join_settings):
        assert not uses_skew_join(skewed_df.join(key_counts_df, "key"))
        assert uses_skew_join(lookup_join(skewed_df, key_counts_df, ["key"]))


def test_lookup_join_with_empty_table_avoids_shuffle(spark, capsys):
    empty_df = read_parquet(spark, "id bigint").groupBy("id").count()
    lookup_join(spark.range(10), empty_df, ["id"], "left").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_working_tables_context_removes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with working_tables(spark):
        inner_paths = get_input_paths(materialize(spark.range(3)))
        assert inner_paths and all(path.exists() for path in inner_paths)
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in inner_paths
    )
    assert outer_paths[0].is_relative_to(
        urlparse(session.get_shared_folder(spark)).path
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.starledger.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        session.get_shared_folder(spark)
