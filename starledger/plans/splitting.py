"""Jobs that write each record to one of several outputs: branches, routes or a quarantine.

The outputs are partitions of one directory, so they are written in one pass and committed together.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation

from starledger.functions.clock import RECENT_WINDOWS, HoppingWindows
from starledger.functions.ratings import IS_RETRACTION
from starledger.functions.records import IS_COMPLETE
from starledger.functions.sql import aliased_columns
from starledger.operators import feeds, frames, screening
from starledger.operators.screening import IS_FRAUD, IS_VALID, ScreeningRule
from starledger.operators.validation import with_reject_reason
from starledger.sources import folders


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as Parquet, partitioned by ``partition_cols``, and read it back.

    If ``path`` already exists, the write is skipped and the earlier run's output is returned.
    """
    spark = df.sparkSession
    folders.write_once(
        spark, df.write.format("parquet").partitionBy(list(partition_cols)), path
    )
    return spark.read.schema(df.schema).parquet(path)


def write_branches(
    records: DataFrame, rules: Mapping[str, Column | str], path: str
) -> DataFrame:
    """Write each record to the ``route=NAME`` partition of the first rule it matches."""
    return write_partitioned(screening.route(records, rules), path, "route")


def write_validated(log: DataFrame, path: str) -> DataFrame:
    """Write records to ``output=accepted``, or to ``output=quarantine`` with a reject reason."""
    output_expr = "IF(reason IS NULL, 'accepted', 'quarantine') AS output"
    return write_partitioned(
        with_reject_reason(log).selectExpr("*", output_expr), path, "output"
    )


def write_decoded(encoded: DataFrame, path: str) -> DataFrame:
    """Write decoded reviews to ``output=decoded``, and quarantine bad frames with their payload."""
    decoded = frames.decode_reviews(encoded)
    routed = decoded.selectExpr(
        "* EXCEPT (payload)",
        f"IF({frames.IS_DECODED}, NULL, payload) AS payload",
        f"IF({frames.IS_DECODED}, 'decoded', 'quarantine') AS output",
    )
    return write_partitioned(routed, path, "output")


def write_encoded(log: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write records as keyed frames, and those missing a required field to ``quarantine_path``."""
    write_partitioned(log.where(f"NOT ({IS_COMPLETE})"), quarantine_path)
    encoded = log.where(IS_COMPLETE).withColumn("payload", frames.encode_review_frame())
    return write_partitioned(
        encoded.selectExpr("record_id", feeds.COURSE_KEY, "payload"), path
    )


def write_routes_with_metrics(
    log: DataFrame,
    path: str,
    now: datetime,
    rule: ScreeningRule = screening.screen,
    windows: HoppingWindows = RECENT_WINDOWS,
) -> DataFrame:
    """Screen records, write them by route to a new directory, and return metrics per tap.

    A tap is a monitored subset of the records: ``valid``, ``fraud`` or ``recent`` (valid records in
    the current window). Metrics are observed during the write, so they need no extra pass.
    """
    tap_predicates = {
        "valid": IS_VALID,
        "fraud": IS_FRAUD,
        "recent": f"{IS_VALID} AND {windows.is_current('created', now)}",
    }
    metric_exprs = {
        tap: f"""struct(
            count_if({predicate}) AS records,
            count_if({predicate} AND {IS_RETRACTION}) AS retractions,
            max(IF({predicate}, record_id, NULL)) AS last_record_id,
            max(IF({predicate}, unix_micros(created), NULL)) AS newest)"""
        for tap, predicate in tap_predicates.items()
    }
    spark = log.sparkSession
    observation = Observation()
    observed = rule(log).observe(observation, *aliased_columns(**metric_exprs))
    if not folders.write_once(
        spark, observed.write.format("parquet").partitionBy("route"), path
    ):
        raise FileExistsError(
            f"{path} holds an earlier run, so there is nothing to observe."
        )
    metrics_table = pa.Table.from_pylist(
        [{"tap": tap, **metrics.asDict()} for tap, metrics in observation.get.items()]
    )
    schema = "tap string, records bigint, retractions bigint, last_record_id bigint, newest bigint"
    return spark.createDataFrame(metrics_table, schema).selectExpr(
        "* EXCEPT (newest)", "timestamp_micros(newest) AS newest_created"
    )
