"""Tests that sliced running aggregates match window functions and spread skewed keys over tasks."""

import pytest

from starledger.operators.running import RunningAggregate, with_running_aggregates
from tests.support import assert_same, collect_sorted_values


def make_skewed_df(spark, sort_key_expr):
    """Build 3,000 rows, most with the same hot key and some with a null key."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 < 9 THEN id % 37 END AS key",
        f"{sort_key_expr} AS major",
        "IF(id % 11 = 0, NULL, hash(id) % 100) AS value",
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(
    "major",
    ["xxhash64(id)", "IF(id % 3 = 0, id, 1500)", "9223372036854775807 - id % 2"],
)
def test_running_aggregates_match_window_functions(spark, major, inclusive):
    skewed_df = make_skewed_df(spark, major)
    aggregates = {
        "total": RunningAggregate("sum", "value", ("key",)),
        "peak": RunningAggregate("max", "value + id", ()),
    }
    frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
    window_spec = f"ORDER BY major, id ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    expected_df = skewed_df.selectExpr(
        "*",
        f"sum(value) OVER (PARTITION BY key {window_spec}) AS total",
        f"max(value + id) OVER ({window_spec}) AS peak",
    )
    assert_same(
        with_running_aggregates(
            skewed_df, ["major", "id"], aggregates, inclusive=inclusive
        ),
        expected_df,
    )


@pytest.mark.parametrize("major", ["id * id", "0L"])
def test_skewed_key_is_distributed_across_all_tasks(spark, major):
    aggregates = {"number": RunningAggregate("sum", "1L", ("key",))}
    numbered_df = with_running_aggregates(
        make_skewed_df(spark, major), ["major", "id"], aggregates
    )
    task_assignments = numbered_df.selectExpr(
        "key", "number", "spark_partition_id() AS task"
    ).toArrow()
    rows_per_task = task_assignments.to_pandas().query("key == 1").task.value_counts()
    assert len(rows_per_task) == 4
    assert rows_per_task.max() < 0.35 * rows_per_task.sum()


def test_running_aggregates_start_from_initial_values(spark):
    df = spark.range(4).selectExpr("id", "id % 2 AS key")
    initial_df = spark.sql(
        "SELECT * FROM VALUES (1L, 10L), (7L, 20L) AS t(key, number)"
    )
    numbered_df = with_running_aggregates(
        df,
        ["id"],
        {"number": RunningAggregate("sum", "1L", ("key",))},
        opening=initial_df,
    )
    assert collect_sorted_values(numbered_df, "id", "number") == [
        (0, 1),
        (1, 11),
        (2, 2),
        (3, 12),
    ]
