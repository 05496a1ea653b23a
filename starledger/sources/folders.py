"""Directory utilities and atomic writes for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starledger.session import WRITE_SETTINGS, default_settings


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme of ``path``, such as ``file`` or ``hdfs``."""
    return _resolve_hadoop_path(spark, path)[1].toUri().getScheme()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for use outside Spark."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted, non-hidden names in a directory, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def publish(spark: SparkSession, write_fn: Callable[[str], None], path: str) -> bool:
    """Atomically create ``path`` unless it exists, and return whether it was written.

    ``write_fn`` writes to a hidden sibling staging path, which is then renamed. Readers never see
    partial output, and retries never overwrite it. Like Spark's own streaming checkpoints, this
    requires a file system with atomic renames and a single writer per path.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        return False
    staging_path = hadoop_path.getParent().suffix(f"/_writing-{uuid.uuid4().hex}")
    write_fn(staging_path.toString())
    if not file_system.rename(staging_path, hadoop_path):
        raise OSError(f"Could not move the finished output to {path}.")
    return True


def write_once(spark: SparkSession, writer: DataFrameWriter, path: str) -> bool:
    """Atomically write a DataFrame to ``path`` unless it exists."""
    with default_settings(spark, WRITE_SETTINGS):
        return publish(spark, writer.save, path)


def write_text(spark: SparkSession, text: str, path: str) -> bool:
    """Atomically write a small text file to ``path`` unless it exists."""

    def write_file(staging_path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    return publish(spark, write_file, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet from ``paths``. With no paths, return a DataFrame Spark knows is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return spark.sql(f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) LIMIT 0")


class FolderTracker:
    """Writes and tracks output directories so that cleanup deletes only its own output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: list[str] = []

    def write(self, writer: DataFrameWriter, path: str) -> None:
        """Write with ``write_once`` and track ``path`` if it was created."""
        if write_once(self._spark, writer, path):
            self._written.append(path)

    def keep_last(self, count: int) -> None:
        """Delete all but the ``count`` most recent tracked directories."""
        while len(self._written) > count:
            file_system, hadoop_path = _resolve_hadoop_path(
                self._spark, self._written.pop(0)
            )
            file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the tracked directories for deletion when the application exits."""
        for path in self._written:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
