"""Kafka source and sink with Schema Registry support."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

# Consumed messages have the frame columns of the encoded review log, plus the message key.
MESSAGES_SCHEMA = "frame_id bigint, source_partition int, arrived_at timestamp, key string, payload binary"

# For Kafka messages, frame_id = offset * MAX_PARTITIONS + partition.
MAX_PARTITIONS = 2**16

_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
}


class Topics(Protocol):
    """Interface for producing to and consuming from message topics."""

    def register(self, topic: str, schema: Mapping) -> int:
        """Register a topic's Avro value schema and return the schema id."""

    def writer(self, topic: str, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that streams ``position``, ``key`` and ``payload`` rows to a topic."""

    def stream(self, topic: str) -> DataFrame:
        """Stream a topic from its earliest message, with schema ``MESSAGES_SCHEMA``."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Spark's Kafka connector must be on the classpath.

    The connector provides at-least-once delivery: a retried batch can produce duplicates.
    """

    spark: SparkSession
    bootstrap_servers: str
    registry_url: str
    options: Mapping[str, str] = field(default_factory=dict)

    def register(self, topic: str, schema: Mapping) -> int:
        """Register the schema and return its id. An already registered schema keeps its id."""
        request = urllib.request.Request(
            f"{self.registry_url}/subjects/{quote(topic)}-value/versions",
            data=json.dumps({"schema": json.dumps(schema)}).encode(),
            headers={"Content-Type": "application/vnd.schemaregistry.v1+json"},
        )
        with urllib.request.urlopen(request, timeout=30) as response:
            return json.load(response)["id"]

    def writer(self, topic: str, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that sends each key's messages to the topic in ``position`` order."""
        options = self._options(topic=topic, **_PRODUCER_OPTIONS)

        def write_batch(batch_df: DataFrame, _: int) -> None:
            to_kafka_records(batch_df).write.format("kafka").options(**options).save()

        return messages.writeStream.foreachBatch(write_batch)

    def stream(self, topic: str) -> DataFrame:
        """Stream the topic's messages from the earliest offset."""
        options = self._options(subscribe=topic, startingOffsets="earliest")
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **own: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **own,
            **self.options,
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows, partitioned by key, or by position for null keys."""
    return (
        messages.repartition(expr("coalesce(key, string(position))"))
        .sortWithinPartitions("position")
        .selectExpr("key", "payload AS value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. Frame ids increase within each partition."""
    return records.selectExpr(
        f"`offset` * {MAX_PARTITIONS} + `partition` AS frame_id",
        "`partition` AS source_partition",
        "`timestamp` AS arrived_at",
        "CAST(key AS STRING) AS key",
        "value AS payload",
    )
