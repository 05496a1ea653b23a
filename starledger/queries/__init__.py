"""Predefined queries that run the library's operators and jobs on a directory of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. A query that runs a job writes to a
new directory under ``spark.checkpoint.dir`` and reads its result back from there. Each module has a
matching ``*_sql.py`` with DuckDB reference queries, which the tests compare the results against.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.clock import timestamp_literal
from starledger.session import new_run_folder
from starledger.streaming.job import Job

# Default value of ``now`` for the queries.
REPORT_TIME = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)

# Models are trained on data available before this time and evaluated on later data.
TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def split_loads_by_arrival(log: DataFrame, now: datetime) -> dict[str, DataFrame]:
    """Split the log by arrival time into a historical load and the last day's incremental load."""
    cutoff = timestamp_literal(now - timedelta(days=1))
    return {
        "history": log.where(f"arrived_at < {cutoff}"),
        "last-day": log.where(f"arrived_at >= {cutoff}"),
    }


def create_job(spark: SparkSession, name: str) -> tuple[Job, str]:
    """Return a job that processes the available input from empty state, and its run directory."""
    run_dir = new_run_folder(spark, name)
    return Job(run_dir.rsplit("/", 1)[1], state_root=f"{run_dir}/jobs"), run_dir
