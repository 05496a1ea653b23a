"""Utilities for starting, resuming and awaiting streaming jobs."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starledger.scratch import working_tables
from starledger.session import (
    WRITE_SETTINGS,
    default_settings,
    get_shared_folder,
    get_shuffle_partitions,
)
from starledger.sources import folders
from starledger.sources.stored import StoredTable

logger = logging.getLogger(__name__)

PROGRESS_SECONDS = 10

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class Job:
    """Streaming job configuration. Restarting with the same id resumes from its checkpoints.

    Attributes:
        job_id: Identifier under which the job's checkpoints and state are stored.
        state_root: Root directory for checkpoints and state. Defaults to a location inside the
            session's shared folder.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available input and terminates.
        clock_slack: Extra state retention for out-of-order arrival times. For data later than
            this, a job recovers the evicted state from its own output, or fails if it cannot.
        batch_bytes: Approximate size of the steps a larger backlog is split into. Pass-through
            stages process the whole backlog at once so that their commits preserve log order.
        order_by_partition: Whether record ids increase only within each source partition, like
            topic offsets. If so, records from different partitions are ordered by batch.
    """

    job_id: str
    state_root: str | None = None
    interval: str | None = None
    clock_slack: timedelta = timedelta(hours=1)
    batch_bytes: int | None = None
    order_by_partition: bool = False

    def folder(self, spark: SparkSession, stage: str) -> str:
        """Return the directory for one stage of this job."""
        root = self.state_root or f"{get_shared_folder(spark)}/starledger/jobs"
        return f"{root}/{self.job_id}/{stage}"

    def pinned(
        self, spark: SparkSession, name: str, value_factory: Callable[[], str]
    ) -> str:
        """Return a value the job's state depends on, computing and persisting it on first start."""
        path = self.folder(spark, name)
        if not folders.exists(spark, path):
            folders.write_text(spark, value_factory(), path)
        return folders.read_text(spark, path)

    def claim(self, spark: SparkSession, output_path: str) -> None:
        """Bind an output directory to this job's checkpoints, or fail if another job owns it.

        The sink skips batch ids it has already committed, so a job reusing it with new
        checkpoints would silently lose its first batches.
        """
        identity = self.pinned(
            spark, "identity", lambda: f"{self.job_id} {uuid.uuid4().hex}"
        )
        folders.write_text(spark, identity, f"{output_path}/_job")
        if folders.read_text(spark, f"{output_path}/_job") != identity:
            raise ValueError(
                f"{output_path} was written under other checkpoints; choose a new output."
            )

    def state_table(
        self,
        spark: SparkSession,
        stage: str,
        schema: str,
        key_columns: Sequence[str],
        *sort_by: str,
    ) -> StoredTable:
        """Return a stage's state table, which persists across batches and can be joined against."""
        path = f"{self.folder(spark, stage)}/table"
        return StoredTable(
            spark, path, schema, key_columns, history=False, sort_by=sort_by
        )

    def append(
        self, stage: str, df: DataFrame, path: str, *partition_columns: str
    ) -> StreamingQuery:
        """Append a stream to Parquet files exactly once, partitioned by ``partition_columns``.

        Read the result from ``path`` itself, where the sink logs which files are committed.
        """
        self.claim(df.sparkSession, path)
        writer = df.writeStream.format("parquet").options(
            path=path, compression="snappy"
        )
        return self.start(
            df.sparkSession, stage, writer.partitionBy(list(partition_columns))
        )

    def each_batch(
        self,
        stage: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each batch and its id. The last batch may be replayed."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with working_tables(batch_df.sparkSession):
                batch_handler(batch_df, batch_id)

        writer = df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch_with_cleanup
        )
        return self.start(df.sparkSession, stage, writer)

    def start(
        self, spark: SparkSession, stage: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a stage's streaming query with its own checkpoint location."""
        checkpoint_path = f"{self.folder(spark, stage)}/checkpoint"
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.queryName(f"{self.job_id}.{stage}").option(
            "checkpointLocation", checkpoint_path
        )
        with default_settings(spark, _build_stream_config(spark, checkpoint_path)):
            return writer.trigger(**trigger_options).start()


class StageRunner:
    """Context manager that runs a chain of stages, each reading the previous stage's output.

    If the job has a trigger interval, the stages run concurrently. Otherwise they run
    sequentially, so that the last stage sees all the input.
    """

    def __init__(self, job: Job) -> None:
        self.job = job
        self._side_by_side = job.interval is not None
        self._running: list[StreamingQuery] = []

    def add(self, *queries: StreamingQuery) -> None:
        """Track a stage's queries, or wait for them to finish when running sequentially."""
        if self._side_by_side:
            self._running += queries
        else:
            await_queries(*queries)

    def __enter__(self) -> StageRunner:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            await_queries(*self._running)
        for query in self._running:
            query.stop()


def await_queries(*queries: StreamingQuery) -> Counter[str]:
    """Wait for the queries to terminate, logging and summing their observed metrics.

    If one fails, the others are stopped and its error is raised.
    """
    totals: Counter[str] = Counter()
    reported_by_query: dict[StreamingQuery, set[int]] = {
        query: set() for query in queries
    }
    try:
        while reported_by_query:
            for query, batch_ids in list(reported_by_query.items()):
                if query.awaitTermination(PROGRESS_SECONDS):
                    del reported_by_query[query]
                totals.update(_collect_new_counts(query, batch_ids))
    finally:
        for query in reported_by_query:
            query.stop()
    return totals


def _collect_new_counts(
    query: StreamingQuery, reported_batch_ids: set[int]
) -> Counter[str]:
    """Log and sum the observed metrics of new batches, adding them to ``reported_batch_ids``."""
    counts: Counter[str] = Counter()
    for progress in query.recentProgress:
        if progress.numInputRows and progress.batchId not in reported_batch_ids:
            reported_batch_ids.add(progress.batchId)
            for metrics in progress.observedMetrics.values():
                logger.info(
                    "%s, batch %d: %s", query.name, progress.batchId, metrics.asDict()
                )
                counts.update(metrics.asDict())
    return counts


def _build_stream_config(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    state_store = "spark.sql.streaming.stateStore"
    settings = {
        **WRITE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        f"{state_store}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{state_store}.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state store's row count costs an extra lookup on every write.
        f"{state_store}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if folders.scheme(spark, checkpoint_path) == "file":
        # On mounted filesystems the default manager spawns several processes for every rename.
        manager = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager
    return settings
