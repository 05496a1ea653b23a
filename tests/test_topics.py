"""Kafka topic tests that need no broker: record layout, ordering and schema IDs."""

import io
import json
import urllib.request

from starledger.schemas import REVIEW_AVRO_SCHEMA
from starledger.sources import topics
from tests.support import collect_rows, collect_sorted_values


def test_consumed_records_preserve_order_within_partition(spark):
    records_df = spark.sql("""
        SELECT *, current_timestamp() AS `timestamp`, binary('7') AS key, X'00' AS value
        FROM VALUES (0, 1L), (2, 0L), (0, 0L) AS t(`partition`, `offset`)""")
    messages = collect_sorted_values(
        topics.from_kafka_records(records_df), "frame_id", "source_partition", "key"
    )
    assert messages == [(0, 0, "7"), (2, 2, "7"), (65536, 0, "7")]


def test_records_with_same_key_are_produced_in_order_by_one_task(spark):
    messages_df = spark.range(99, -1, -1, 4).selectExpr(
        "id AS position", "string(id % 2) AS key", "binary(string(id)) AS payload"
    )
    rows = collect_rows(
        topics.to_kafka_records(messages_df).selectExpr(
            "*", "spark_partition_id() task"
        )
    )
    odd_key_rows = [row for row in rows if row["key"] == "1"]
    assert [int(row["value"]) for row in odd_key_rows] == list(range(1, 100, 2))
    assert len({row["task"] for row in odd_key_rows}) == 1


def test_schema_is_registered_under_topic_value_subject(spark, monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(b'{"id": 41}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The broker and schema registry addresses are placeholders.
    kafka = topics.KafkaTopics(spark, "broker.test:9092", "https://registry.test")
    assert kafka.register("reviews", REVIEW_AVRO_SCHEMA) == 41
    assert (
        requests[0].full_url == "https://registry.test/subjects/reviews-value/versions"
    )
    assert json.loads(json.loads(requests[0].data)["schema"]) == REVIEW_AVRO_SCHEMA
