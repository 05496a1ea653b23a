"""Idempotent Parquet sinks that write data in named loads and skip loads already committed.

A job can be safely rerun after any failure, because it retries its last load under the same name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.dedup import last_per_key
from starledger.scratch import materialize
from starledger.sources import folders
from starledger.sources.tables import stream_files


def format_load_name(number: int, prefix: str = "batch") -> str:
    """Return a zero-padded load name that sorts in numeric order."""
    return f"{prefix}-{number:012d}"


class LoadLog:
    """An append-only, snappy-compressed Parquet dataset with one ``load=`` partition per load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` is a directory that is empty or has only ``load=`` partitions."""
        names = folders.children(spark, path)
        return folders.exists(spark, path) and all(
            name.startswith("load=") for name in names
        )

    def loads(self) -> list[str]:
        """Return the sorted names of the committed loads."""
        return [
            name.removeprefix("load=")
            for name in folders.children(self.spark, self.path)
        ]

    def next_load(self) -> str:
        """Return the next sequential load name, even if older loads have been deleted."""
        load_names = self.loads()
        return format_load_name(
            int(load_names[-1].rsplit("-", 1)[1]) + 1 if load_names else 0
        )

    def append(self, load_name: str, data: DataFrame | Callable[..., object]) -> bool:
        """Append ``data`` unless the load already exists, and return whether it was written.

        ``data`` is a DataFrame or a write callback that takes a directory and writer options.
        The callback's output is committed atomically when it returns.
        """
        load_path = f"{self.path}/load={_checked(load_name)}"
        if callable(data):
            write_fn = partial(
                data, compression="snappy", partitionBy=self.partition_by
            )
            return folders.publish(self.spark, write_fn, load_path)
        writer = data.write.format("parquet").option("compression", "snappy")
        return folders.write_once(
            self.spark, writer.partitionBy(self.partition_by), load_path
        )

    def read(self, load_name: str | None = None) -> DataFrame:
        """Read all rows, or only those of the given load."""
        if load_name is not None:
            return folders.read_parquet(
                self.spark, self.schema, f"{self.path}/load={load_name}"
            )
        return self._with_load_names(bool(self.loads())).drop("load")

    def before(self, load_name: str) -> DataFrame:
        """Read the loads whose names sort before ``load_name``."""
        has_loads = any(name < load_name for name in self.loads())
        return (
            self._with_load_names(has_loads)
            .where(f"load < '{_checked(load_name)}'")
            .drop("load")
        )

    def latest(self, key: Sequence[str], order_by: str) -> DataFrame:
        """Return the latest row per key by ``order_by``. Keys must be unique within each load."""
        df = self.read()
        if len(self.loads()) < 2:
            return df
        return last_per_key(df, key, order_by).selectExpr(*df.columns)

    def stream(self, unordered_bytes: int | None = None) -> DataFrame:
        """Stream all rows with ``stream_files``, excluding the ``partition_by`` columns.

        The stream may start before the first load. Spark can't add partition columns after a
        stream starts, so the files are read without partition discovery.
        """
        folders.create(self.spark, self.path)
        stream_df = stream_files(
            self.spark,
            self.path,
            self.schema,
            unordered_bytes=unordered_bytes,
            recursiveFileLookup="true",
        )
        return stream_df.drop(*self.partition_by)

    def _with_load_names(self, has_loads: bool) -> DataFrame:
        paths = [self.path] if has_loads else []
        return folders.read_parquet(self.spark, f"{self.schema}, load string", *paths)


class _Version(NamedTuple):
    """A stored table version: either a full snapshot (``whole``) or a delta (``changes``)."""

    number: int
    kind: str
    load: str

    @classmethod
    def of(cls, dir_name: str) -> _Version:
        number, kind, load_name = dir_name.split("-", 2)
        return cls(int(number), kind, load_name)

    @property
    def folder(self) -> str:
        return f"{self.number:012d}-{self.kind}-{_checked(self.load)}"


class StoredTable:
    """A merge-on-read table with one row per key, updated in atomic loads.

    A load writes a delta of changed and deleted rows, so write cost scales with the load's size.
    Every ``rewrite_every``-th load compacts the table into a full snapshot to keep reads cheap.
    Earlier versions are retained; with ``history=False``, those written by this instance are
    deleted once they are two compactions old, and only retained loads are detected as duplicates.
    Files are sorted by ``sort_by`` so that filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        rewrite_every: int = 10,
        history: bool = True,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._rewrite_every = rewrite_every
        self._history = history
        self._sort_by = sort_by
        self._folders = folders.FolderTracker(spark)

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [version.load for version in self._versions()]

    def last_number(self) -> int:
        """Return the highest batch number among loads named by ``format_load_name``, or -1."""
        matches = (
            re.fullmatch(r"batch-(\d+)", load_name) for load_name in self.loads()
        )
        return max((int(match[1]) for match in matches if match), default=-1)

    def read(self, where: str = "true") -> DataFrame:
        """Read the current version. Later loads don't affect the returned DataFrame.

        ``where`` is pushed down to the scan. It may only use columns that are immutable per key.
        """
        return self._current(lambda df: df.where(where))

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the current rows with ``lookup_df``, whose columns must be immutable per key.

        The lookup values are materialized first so that Spark knows their size and can broadcast
        a small batch, which avoids shuffling the rest of the table.
        """
        if not self.loads():
            return self.read()
        lookup_df = materialize(lookup_df.distinct())
        return self._current(
            lambda df: df.join(lookup_df, lookup_df.columns, "left_semi").select(
                *df.columns
            )
        )

    def merged(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``df`` (one row per key) with the matching stored rows, ready to upsert.

        ``merge_fn`` must reduce its input to one row per key.
        """
        if not self.loads():
            return df
        df = materialize(df)
        return merge_fn(df.unionByName(self.matching(df.select(*self.key))))

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot if the table has no loads yet."""
        if not self.loads():
            self.replace("initial", df)

    def replace(self, load_name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._store(load_name, "whole", df)

    def upsert(self, load_name: str, df: DataFrame, forget: str = "false") -> None:
        """Upsert ``df`` (one row per key) and delete all keys matching the ``forget`` predicate.

        ``forget`` may only use columns that are immutable per key.
        """
        deletes_df = self.read(forget).selectExpr("*", "true AS _deleted")
        upserts_df = df.where(f"({forget}) IS NOT TRUE").selectExpr(
            "*", "false AS _deleted"
        )
        changes = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
        if 0 < len(self._current_paths()) < self._rewrite_every:
            self._store(load_name, "changes", changes)
        else:
            self._store(load_name, "whole", self._apply(self.read(), changes))

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        paths = self._current_paths()
        snapshot = filter_fn(folders.read_parquet(self.spark, self.schema, *paths[:1]))
        if len(paths) < 2:
            return snapshot
        changes_schema = f"{self.schema}, _deleted boolean, _version bigint"
        changes = filter_fn(
            folders.read_parquet(self.spark, changes_schema, *paths[1:])
        )
        return self._apply(snapshot, last_per_key(changes, self.key, "_version"))

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        return (
            changes.where("NOT _deleted")
            .selectExpr(*snapshot.columns)
            .unionByName(unchanged_df)
        )

    def _versions(self) -> list[_Version]:
        return [
            _Version.of(dir_name)
            for dir_name in folders.children(self.spark, self.path)
        ]

    def _current_paths(self) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent deltas."""
        paths: list[str] = []
        for version in self._versions():
            if version.kind == "whole":
                paths.clear()
            paths.append(f"{self.path}/{version.folder}")
        return paths

    def _store(self, load_name: str, kind: str, df: DataFrame) -> None:
        versions = self._versions()
        if any(version.load == load_name for version in versions):
            return
        version = _Version(versions[-1].number + 1 if versions else 0, kind, load_name)
        if kind == "changes":
            df = df.selectExpr("*", f"{version.number}L AS _version")
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        self._folders.write(df.write.format("parquet"), f"{self.path}/{version.folder}")
        if not self._history:
            self._folders.keep_last(2 * self._rewrite_every)


def _checked(load_name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_name):
        raise ValueError(
            f"A load name takes letters, digits, '_', '.' and '-', not {load_name!r}."
        )
    return load_name
