"""A many-to-one join that stays eligible for Spark's skew join optimization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which must have one row per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions of ``df`` across tasks. It only splits them if the join's
    shuffles aren't shared, but an aggregation on the same keys before or after the join would share
    them. Re-projecting the keys as new attributes before and after the join prevents that sharing.
    """
    return _hide_key_partitioning(
        df.join(_hide_key_partitioning(lookup_df, join_keys), list(join_keys), how),
        join_keys,
    )


def _hide_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-project ``keys`` so that the planner no longer treats ``df`` as partitioned by them.

    ``explode`` is the only generator through which Spark propagates empty relations, so a join
    with a job's empty initial state is still pruned from the plan.
    """
    non_key_cols = [f"`{name}`" for name in df.columns if name not in keys]
    exploded_df = df.selectExpr(
        f"explode(array(struct({', '.join(keys)}))) AS _key", *non_key_cols
    )
    return exploded_df.selectExpr("_key.*", *non_key_cols)
