"""Read and write reviews and statistics as Avro files with fixed record schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.records import IS_COMPLETE
from starledger.functions.sql import aliased_columns
from starledger.operators.frames import STATISTIC_OR_DEFAULTS
from starledger.schemas import REVIEW_AVRO_SCHEMA, STATISTIC_AVRO_SCHEMA
from starledger.sources import folders

# Spark ships this format; only its short name "avro" needs the separate connector package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_reviews(log: DataFrame, path: str, quarantine_path: str) -> None:
    """Write reviews to ``path`` as Avro and quarantine records missing a required field as Parquet.

    Existing outputs are left unchanged.
    """
    records = log.where(IS_COMPLETE).selectExpr(
        "review_id AS id",
        "title",
        "content",
        "rating",
        "created",
        "modified",
        "reviewer AS user",
        "struct(course_id AS id, course.title, course.url) AS course",
    )
    _write(records, REVIEW_AVRO_SCHEMA, path)
    invalid_df = log.where(f"NOT ({IS_COMPLETE})")
    folders.write_once(
        log.sparkSession, invalid_df.write.format("parquet"), quarantine_path
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from Avro files, using the review log's column names."""
    return _read(spark, REVIEW_AVRO_SCHEMA, path).selectExpr(
        "id AS review_id",
        "title",
        "content",
        "rating",
        "created",
        "modified",
        "`user` AS reviewer",
        "course.id AS course_id",
        "struct(course.title, course.url) AS course",
    )


def write_statistics(statistics: DataFrame, path: str) -> None:
    """Write statistics to ``path`` unless it exists, replacing nulls with field defaults."""
    _write(
        statistics.select(*aliased_columns(**STATISTIC_OR_DEFAULTS)),
        STATISTIC_AVRO_SCHEMA,
        path,
    )


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read statistics from Avro files."""
    return _read(spark, STATISTIC_AVRO_SCHEMA, path)


def _write(records: DataFrame, schema: Mapping, path: str) -> None:
    writer = records.write.format(AVRO_FORMAT).option("avroSchema", json.dumps(schema))
    folders.write_once(records.sparkSession, writer, path)


def _read(spark: SparkSession, schema: Mapping, path: str) -> DataFrame:
    return (
        spark.read.format(AVRO_FORMAT)
        .option("avroSchema", json.dumps(schema))
        .load(path)
    )
