"""A file-based fake of a message broker and its schema registry."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starledger.sources import folders
from starledger.sources.tables import stream_files
from starledger.sources.topics import MESSAGES_SCHEMA


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet directories under ``path``, for running without a broker."""

    spark: SparkSession
    path: str
    partitions: int = 3

    def register(self, topic: str, schema: Mapping) -> int:
        """Register the schema and return its id. Distinct schemas are numbered from 1."""
        registry_path = f"{self.path}/schemas"
        schema_json = json.dumps(schema)
        schema_ids = folders.children(self.spark, registry_path)
        for schema_id in schema_ids:
            if (
                folders.read_text(self.spark, f"{registry_path}/{schema_id}")
                == schema_json
            ):
                return int(schema_id)
        folders.write_text(
            self.spark, schema_json, f"{registry_path}/{len(schema_ids) + 1}"
        )
        return len(schema_ids) + 1

    def writer(self, topic: str, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each message to the topic's directory exactly once."""
        partition_expr = (
            f"pmod(hash(coalesce(key, string(position))), {self.partitions})"
        )
        frames_df = messages.selectExpr(
            "position AS frame_id",
            f"{partition_expr} AS source_partition",
            "current_timestamp() AS arrived_at",
            "key",
            "payload",
        )
        return frames_df.writeStream.format("parquet").option(
            "path", self._folder(topic)
        )

    def stream(self, topic: str) -> DataFrame:
        """Stream the topic's committed messages, starting from the earliest."""
        return stream_files(self.spark, self._folder(topic), MESSAGES_SCHEMA)

    def _folder(self, topic: str) -> str:
        return f"{self.path}/topics/{topic}"
