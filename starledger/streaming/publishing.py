"""Publish and consume review and statistics topics using registered schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.records import IS_COMPLETE
from starledger.operators import frames
from starledger.schemas import (
    FEEDS,
    REVIEW_AVRO_SCHEMA,
    STATISTIC_COLUMNS,
    STATISTIC_AVRO_SCHEMA,
)
from starledger.sources.topics import Topics
from starledger.streaming.job import Job

REVIEW_TOPIC = "reviews"


def publish_reviews(
    log: DataFrame, topics: Topics, job: Job, topic: str = REVIEW_TOPIC
) -> StreamingQuery:
    """Publish every record that conforms to the review schema, with a null message key."""
    payload = frames.encode_review_frame(topics.register(topic, REVIEW_AVRO_SCHEMA))
    messages = (
        log.where(IS_COMPLETE)
        .withColumn("payload", payload)
        .selectExpr("record_id AS position", "string(NULL) AS key", "payload")
    )
    return job.start(
        log.sparkSession, f"publish-{topic}", topics.writer(topic, messages)
    )


def publish_statistics(
    updates: DataFrame, topics: Topics, job: Job, feeds: Sequence[str] = FEEDS
) -> list[StreamingQuery]:
    """Publish each statistics update to the topic named after its feed, keyed by course id."""
    queries = []
    for feed in feeds:
        payload = frames.encode_statistic_frame(
            topics.register(feed, STATISTIC_AVRO_SCHEMA)
        )
        messages = (
            updates.where(col("feed") == feed)
            .withColumn("payload", payload)
            .selectExpr("update_id AS position", "string(course_id) AS key", "payload")
        )
        writer = topics.writer(feed, messages)
        queries.append(job.start(updates.sparkSession, f"publish-{feed}", writer))
    return queries


def consume_reviews(topics: Topics, topic: str = REVIEW_TOPIC) -> DataFrame:
    """Read a review topic as a review log, the input format of every streaming job."""
    schema_id = topics.register(topic, REVIEW_AVRO_SCHEMA)
    return frames.to_review_log(frames.decode_reviews(topics.stream(topic), schema_id))


def consume_statistics(topics: Topics, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Read the feed topics as a single stream of statistics updates for the serving job."""
    streams = (
        frames.decode_statistics(
            topics.stream(feed), topics.register(feed, STATISTIC_AVRO_SCHEMA)
        )
        .where(frames.IS_DECODED)
        .select(
            col("frame_id").alias("update_id"),
            lit(feed).alias("feed"),
            col("arrived_at").alias("published_at"),
            *STATISTIC_COLUMNS,
        )
        for feed in feeds
    )
    return reduce(DataFrame.union, streams)
