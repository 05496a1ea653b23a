"""Temporary tables for reusing intermediate results and truncating lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.session import WRITE_SETTINGS, default_settings, new_run_folder
from starledger.sources.folders import FolderTracker

_SCOPE: ContextVar[FolderTracker | None] = ContextVar("working_tables", default=None)

# Shuffle files are no longer needed once a table is written, so free the executors' disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(
    df: DataFrame, output_dir: str | None = None, **options: object
) -> DataFrame:
    """Write ``df`` to a table in the shared folder, so it survives executor loss, and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark an accurate size for
    broadcast decisions. It is deleted when the enclosing ``working_tables`` block exits, or at
    application exit if there is no such block. ``options`` are passed to the Parquet writer.

    To avoid an intermediate copy, pass ``output_dir`` to append directly to an output folder. The
    returned DataFrame then covers all data in that folder, which is never cleaned up.
    """
    if output_dir is None:
        return _write(_SCOPE.get(), df, **options)
    spark = df.sparkSession
    with default_settings(spark, WRITE_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS):
        df.write.save(output_dir, "parquet", "append", **options)
    return spark.read.schema(df.schema).parquet(output_dir)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track temporary tables written by ``materialize`` in this block and delete them on exit.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    materialize_result = partial(_write, _SCOPE.get())
    tracker = FolderTracker(spark)
    token = _SCOPE.set(tracker)
    try:
        yield materialize_result
    finally:
        _SCOPE.reset(token)
        tracker.keep_last(0)


def _write(block: FolderTracker | None, df: DataFrame, **options: object) -> DataFrame:
    spark = df.sparkSession
    path = new_run_folder(spark, "working")
    tracker = block or FolderTracker(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        tracker.write(df.write.format("parquet").options(**options), path)
    if block is None:
        tracker.remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)
