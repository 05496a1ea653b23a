"""Batch and streaming readers for input tables, always with an explicit schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from starledger.schemas import TABLE_SCHEMAS
from starledger.sources import folders

# By default Spark skips files a week older than the newest, which can drop copied or moved files.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class OutOfOrderError(ValueError):
    """Raised when input arrives too late for a job to produce an exact result."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table declared in ``schemas.TABLE_SCHEMAS`` from the beginning."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    unordered_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream files of any format from ``path``, passing ``options`` to Spark's file source.

    Each micro-batch reads all files committed since the previous one, regardless of age.
    Order-independent jobs can cap the batch size with ``unordered_bytes``. This splits batches by
    modification time rather than log order, so order-sensitive jobs must use ``Job.batch_bytes``.
    """
    if any(option.lower().endswith("pertrigger") for option in options):
        raise ValueError(
            "Files are not in log order; bound the batches with Job.batch_bytes."
        )
    if unordered_bytes:
        options["maxBytesPerTrigger"] = str(unordered_bytes)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        parent_dir, file_name = path.rsplit("/", 1) if "/" in path else (".", path)
        path = f"{parent_dir}/{{{re.escape(file_name)}}}"
    reader = spark.readStream.schema(schema).format(file_format)
    return reader.options(**(_MAX_FILE_AGE_OPTIONS | options)).load(path)
