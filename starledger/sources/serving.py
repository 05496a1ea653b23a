"""Serving tables, with one table per feed and one row per course.

Each row stores its message's ``update_id`` and is never overwritten by a message with a lower
one. Duplicates, replays and batch boundaries therefore don't affect the served data.
"""

from __future__ import annotations

import logging
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import reduce
from typing import Protocol
from urllib.parse import quote, urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starledger.schemas import FEEDS, STATISTIC_SCHEMA, STATISTIC_TYPES
from starledger.scratch import materialize
from starledger.session import is_local
from starledger.sources import folders
from starledger.sources.stored import StoredTable

logger = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.starledger.serving.url"

_COLUMN_TYPES = {**STATISTIC_TYPES, "update_id": "bigint"}


class ServingTables(Protocol):
    """Interface for the statistics serving store. Feeds not listed in ``feeds`` are skipped."""

    feeds: Sequence[str]

    def upsert(self, messages: DataFrame) -> None:
        """Upsert ``messages`` (at most one per feed and course), creating missing tables."""

    def read(self) -> DataFrame:
        """Read the statistics from all serving tables, with a ``feed`` column."""


class DatabaseTables:
    """Serving tables in a SQL database, named after their feeds with an optional ``prefix``.

    Executors load a batch into a staging table over ``connections`` parallel connections. The
    database then merges it into all serving tables in one transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 3,
        prefix: str = "",
        feeds: Sequence[str] = FEEDS,
    ) -> None:
        self.feeds = feeds
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._tables = {feed: prefix + feed for feed in feeds}
        self._is_postgres = url.startswith("jdbc:postgresql:")

    def upsert(self, messages: DataFrame) -> None:
        """Upsert ``messages`` (at most one per feed and course), creating missing tables."""
        self._create_missing_tables()
        staging = f"staged_{uuid.uuid4().hex}"
        self._execute(
            [f"CREATE TABLE {staging} ({staging_definitions(self._is_postgres)})"]
        )
        try:
            df = messages.selectExpr("feed", *_COLUMN_TYPES).repartition(
                self._connections
            )
            # Spark's built-in uuid() would generate the same values on a task retry.
            df = df.selectExpr(
                "*", "reflect('java.util.UUID', 'randomUUID') AS staged_id"
            )
            df.write.jdbc(self._url, staging, "append", self._properties)
            self._execute(
                [f'CREATE INDEX {staging}_key ON {staging} ("course_id", "feed")']
            )
            self._execute(
                build_upsert_statements(staging, self._tables, self._is_postgres)
            )
        finally:
            self._execute([f"DROP TABLE {staging}"])

    def read(self) -> DataFrame:
        """Read all serving tables over parallel JDBC connections, with a ``feed`` column."""
        self._create_missing_tables()
        num_partitions = self._connections
        predicates = [
            f'ABS(MOD("course_id", {num_partitions})) = {i}'
            for i in range(num_partitions)
        ]
        options = {"predicates": predicates, "properties": self._properties}
        read_jdbc = self._spark.read.jdbc
        return _union_feed_tables(
            {
                feed: read_jdbc(self._url, _quote(name), **options)
                for feed, name in self._tables.items()
            }
        )

    def _create_missing_tables(self) -> None:
        missing_tables = []
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            for name in self._tables.values():
                with closing(
                    metadata.getTables(None, connection.getSchema(), name, None)
                ) as rs:
                    # JDBC treats the name as a LIKE pattern, in which '_' matches any character.
                    if name not in [
                        rs.getString("TABLE_NAME") for _ in iter(rs.next, False)
                    ]:
                        missing_tables.append(name)
        schema_ddl = (
            f'{column_definitions(self._is_postgres)}, PRIMARY KEY ("course_id")'
        )
        self._execute(
            [f"CREATE TABLE {_quote(name)} ({schema_ddl})" for name in missing_tables]
        )

    def _execute(self, statements: list[str]) -> None:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as stmt:
            for sql in statements:
                stmt.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def column_definitions(postgres: bool) -> str:
    """Return serving table column DDL. Non-key columns are nullable, as the average may be null."""
    sql_types = {"string": "TEXT" if postgres else "CLOB", "double": "DOUBLE PRECISION"}
    return ", ".join(
        f'"{name}" {sql_types.get(dtype, dtype.upper())}{" NOT NULL" if name == "course_id" else ""}'
        for name, dtype in _COLUMN_TYPES.items()
    )


def staging_definitions(postgres: bool) -> str:
    """Return staging table column DDL. ``staged_id`` distinguishes duplicates from task retries."""
    return (
        f'"feed" VARCHAR(255), {column_definitions(postgres)}, "staged_id" VARCHAR(36)'
    )


def build_upsert_statements(
    staging: str, tables: Mapping[str, str], postgres: bool
) -> list[str]:
    """Build the SQL to upsert a staging table into each feed's table, run as one transaction."""
    columns = ", ".join(f'"{name}"' for name in _COLUMN_TYPES)
    # Deduplicate first: if an executor is lost just after a commit, the retry stages its rows again.
    statements = [
        f"DELETE FROM {staging} WHERE EXISTS (SELECT 1 FROM {staging} s "
        f'WHERE s."course_id" = {staging}."course_id" AND s."feed" = {staging}."feed" '
        f'AND s."staged_id" < {staging}."staged_id")'
    ]
    for feed, table_name in tables.items():
        table = _quote(table_name)
        from_clause = f"""FROM {staging} s WHERE s."feed" = {_quote(feed, "'")}"""
        insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} {from_clause}"
        if postgres:
            update_columns = (name for name in _COLUMN_TYPES if name != "course_id")
            assignments = ", ".join(
                f'"{name}" = EXCLUDED."{name}"' for name in update_columns
            )
            statements.append(
                f'{insert_sql} ON CONFLICT ("course_id") DO UPDATE SET {assignments} '
                f'WHERE EXCLUDED."update_id" >= {table}."update_id"'
            )
        else:
            key_condition = f's."course_id" = {table}."course_id"'
            version_condition = f's."update_id" >= {table}."update_id"'
            statements += [
                f"DELETE FROM {table} WHERE EXISTS "
                f"(SELECT 1 {from_clause} AND {key_condition} AND {version_condition})",
                f"{insert_sql} AND NOT EXISTS (SELECT 1 FROM {table} WHERE {key_condition})",
            ]
    return statements


class ParquetTables:
    """Parquet-backed serving tables, for deployments without a database."""

    def __init__(
        self, spark: SparkSession, path: str, feeds: Sequence[str] = FEEDS
    ) -> None:
        self.feeds = feeds
        schema = f"{STATISTIC_SCHEMA}, update_id bigint"
        self._tables = {
            feed: StoredTable(
                spark,
                f"{path}/{quote(feed, safe='')}",
                schema,
                ["course_id"],
                history=False,
            )
            for feed in feeds
        }

    def upsert(self, messages: DataFrame) -> None:
        """Upsert ``messages`` (at most one per feed and course), creating missing tables."""
        messages = materialize(messages)
        for feed, table in self._tables.items():
            existing_df = table.read().selectExpr("course_id", "update_id AS served_id")
            updates_df = (
                messages.where(col("feed") == feed)
                .join(existing_df, "course_id", "left")
                .where("served_id IS NULL OR update_id >= served_id")
            )
            table.upsert(uuid.uuid4().hex, updates_df.selectExpr(*_COLUMN_TYPES))

    def read(self) -> DataFrame:
        """Read the statistics from all serving tables, with a ``feed`` column."""
        return _union_feed_tables(
            {feed: table.read() for feed, table in self._tables.items()}
        )


def default_tables(
    spark: SparkSession,
    run_dir: str,
    feeds: Sequence[str] = FEEDS,
    *,
    allow_parquet: bool = False,
) -> ServingTables:
    """Return the default serving tables for the run in ``run_dir``.

    Uses the database at ``spark.starledger.serving.url`` with a run-specific table prefix. If that
    is unset, a local session uses an embedded Derby database in ``run_dir``. Cluster executors
    can't reach an embedded database, so callers that don't need a SQL database can set
    ``allow_parquet`` to fall back to ``ParquetTables`` in ``run_dir`` with a warning.

    Raises:
        ValueError: If no database is available and the Parquet fallback is disabled.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        prefix = f"run-{zlib.crc32(run_dir.encode()):08x}-"
        return DatabaseTables(spark, url, prefix=prefix, feeds=feeds)
    run_uri = urlparse(run_dir)
    if not is_local(spark) or run_uri.scheme not in ("", "file"):
        if allow_parquet:
            logger.warning(
                "%s is unset; serving from Parquet in %s", DATABASE_URL_SETTING, run_dir
            )
            return ParquetTables(spark, run_dir, feeds)
        raise ValueError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors can reach."
        )
    folders.create(spark, run_dir)
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.file", f"{run_uri.path}/derby.log"
    )
    return DatabaseTables(
        spark, f"jdbc:derby:{run_uri.path}/database;create=true", feeds=feeds
    )


def _quote(text: str, quote_char: str = '"') -> str:
    return f"{quote_char}{text.replace(quote_char, 2 * quote_char)}{quote_char}"


def _union_feed_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    feed_dfs = (
        tables[feed].select(lit(feed).alias("feed"), *STATISTIC_TYPES)
        for feed in tables
    )
    return reduce(DataFrame.union, feed_dfs)
