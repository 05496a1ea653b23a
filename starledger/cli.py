"""Command-line interface with one subcommand per job and one for running predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.hashing import record_bucket, text_bucket
from starledger.models.fraud import ScreeningModel, train_screening_model
from starledger.operators.crawls import PAGE_SIZE
from starledger.operators.screening import FRAUD_PERCENT, ScreeningRule, screen
from starledger.plans import backfill, crawl
from starledger.plans.ingest import PageIngest
from starledger.plans.maintained import DeletionFeed
from starledger.queries import (
    crawling,
    estimates,
    learning,
    records,
    screening,
    serving,
    statistics,
    streams,
)
from starledger.schemas import (
    CRAWLS_SCHEMA,
    FEEDS,
    FETCHES_SCHEMA,
    REVIEW_LOG_SCHEMA,
    STATS_MESSAGES_SCHEMA,
    FRAUD_LABELS_SCHEMA,
)
from starledger.session import build_session
from starledger.sources.feed import StatsFeed
from starledger.sources.folders import read_parquet
from starledger.sources.service import HttpService
from starledger.sources.serving import DatabaseTables, ParquetTables, ServingTables
from starledger.sources.stored import LoadLog
from starledger.sources.tables import stream_files
from starledger.sources.topics import KafkaTopics
from starledger.streaming import publishing
from starledger.streaming.expiry import EXPIRING_FEED, SignedReviews, run_expiring_stats
from starledger.streaming.job import Job, await_queries
from starledger.streaming.records import start_screening, stream_valid
from starledger.streaming.serving import run_chain, run_expiring_chain, start_serving
from starledger.streaming.totals import start_aggregation

QUERY_MODULES = (
    crawling,
    records,
    screening,
    statistics,
    streams,
    serving,
    estimates,
    learning,
)

TOPIC_PREFIX = "topic:"

# Read database credentials from the environment to keep them out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "STARLEDGER_DB_USER",
    "password": "STARLEDGER_DB_PASSWORD",
}

OPTIONS = {
    "name": {"help": "the query to run"},
    "--data": {"required": True, "help": "folder with the input tables"},
    "--source": {
        "required": True,
        "help": "Parquet input, or topic:NAME for a stream from Kafka",
    },
    "--verdicts": {"required": True, "help": "Parquet table of moderators' verdicts"},
    "--output": {"required": True, "help": "folder for the outputs"},
    "--save": {
        "help": "new folder for the result; by default its first rows are shown"
    },
    "--serving": {
        "required": True,
        "help": "JDBC URL, or a folder for Parquet serving tables",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "ISO time to take as now; UTC if no zone",
    },
    "--job-id": {"required": True, "help": "the id under which the job resumes"},
    "--state": {
        "help": "folder for checkpoints; by default inside spark.checkpoint.dir"
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "help": "work off a backlog in ranges of about this size",
    },
    "--slack-minutes": {
        "type": int,
        "default": 60,
        "help": "extra time to keep state for",
    },
    "--order-by-partition": {
        "action": "store_true",
        "help": "the log came from a topic",
    },
    "--feed": {
        "default": EXPIRING_FEED,
        "help": "the name to publish the statistics under",
    },
    "--feeds": {
        "nargs": "+",
        "help": "the feeds to take; by default those of the standard jobs",
    },
    "--crawls": {"required": True, "help": "Parquet table of crawls"},
    "--fetches": {"required": True, "help": "Parquet table of the crawls' replies"},
    "--screened": {"action": "store_true", "help": "the source is an output of screen"},
    "--fraud-percent": {
        "type": int,
        "default": FRAUD_PERCENT,
        "help": "the share to flag",
    },
    "--text-hash": {
        "action": "store_true",
        "help": "hash the text form, not the Avro bytes",
    },
    "--model": {"help": "screen with the model that train saved in this folder"},
    "--url": {"required": True, "help": "base URL of the review service"},
    "--parameter": {
        "action": "append",
        "default": [],
        "help": "NAME=VALUE for every request",
    },
    "--courses": {"type": int, "nargs": "+", "help": "course ids"},
    "--first-crawl-id": {
        "type": int,
        "default": 1,
        "help": "crawls are numbered from here",
    },
    "--page-size": {"type": int, "default": PAGE_SIZE, "help": "reviews per page"},
    "--connections": {
        "type": int,
        "default": HttpService.connections,
        "help": "requests at once",
    },
    "--rate": {
        "type": float,
        "default": HttpService.requests_per_second,
        "help": "per second",
    },
    "--attempts": {
        "type": int,
        "default": HttpService.max_attempts,
        "help": "per page and run",
    },
    "--brokers": {"help": "Kafka bootstrap servers"},
    "--registry": {"help": "URL of the schema registry"},
    "--topic": {
        "help": "send reviews to this topic; without it the source holds statistics"
    },
}
KAFKA_OPTIONS = ("--brokers", "--registry")
MICRO_BATCH_OPTIONS = (
    "--interval",
    "--batch-bytes",
    "--slack-minutes",
    "--order-by-partition",
)
STREAM_OPTIONS = (
    "--source",
    "--job-id",
    "--state",
    *MICRO_BATCH_OPTIONS,
    *KAFKA_OPTIONS,
)
SERVICE_OPTIONS = (
    "--url",
    "--parameter",
    "--connections",
    "--rate",
    "--attempts",
    "--page-size",
)
SCREENING_OPTIONS = ("--fraud-percent", "--text-hash", "--model")


def run_crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch all review pages for the given courses into OUTPUT/replies."""
    if not args.courses:
        raise SystemExit("crawl needs --courses.")
    numbered_courses = enumerate(args.courses, args.first_crawl_id)
    crawls = spark.createDataFrame(
        [
            (crawl_id, course_id, args.page_size)
            for crawl_id, course_id in numbered_courses
        ],
        "crawl_id bigint, course_id bigint, page_size int",
    )
    parameters = dict(parameter.split("=", 1) for parameter in args.parameter)
    service = HttpService(
        args.url, parameters, args.connections, args.rate, args.attempts
    )
    crawl.crawl(crawls, service, args.output).show()


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest fetched pages into the review log at OUTPUT/reviews."""
    PageIngest(spark, args.output).run(
        read_parquet(spark, FETCHES_SCHEMA, args.source), args.courses
    )


def run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a review stream into valid and fraud outputs."""
    query = start_screening(
        _read_review_stream(spark, args),
        args.output,
        _build_job(args),
        _build_screening_rule(spark, args),
    )
    counts = await_queries(query)
    print(f"valid: {counts['valid']}, fraud: {counts['fraud']}")


def run_aggregate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish lifetime and recent statistics for a review stream to OUTPUT/feeds."""
    feed = StatsFeed(spark, f"{args.output}/feeds")
    unusable_path = f"{args.output}/unusable"
    await_queries(
        *start_aggregation(
            _read_review_stream(spark, args),
            feed,
            unusable_path,
            _build_job(args),
            args.now,
        )
    )


def run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish deduplicated review statistics with 90-day retention to OUTPUT/feeds."""
    job = _build_job(args)
    feed = StatsFeed(spark, f"{args.output}/feeds")
    signed_reviews = SignedReviews(spark, f"{args.output}/signed", job)
    run_expiring_stats(
        _read_review_stream(spark, args), signed_reviews, feed, job, args.now, args.feed
    )


def run_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a stream of statistics messages into the serving tables."""
    if args.source.startswith(TOPIC_PREFIX):
        messages = publishing.consume_statistics(
            _topics(spark, args), args.feeds or FEEDS
        )
    else:
        messages = _read_file_stream(
            spark, args, STATS_MESSAGES_SCHEMA, args.batch_bytes
        )
    await_queries(
        start_serving(
            messages, _tables(spark, args, [*FEEDS, EXPIRING_FEED]), _build_job(args)
        )
    )


def run_whole_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a review stream, aggregate it and serve the statistics."""
    review_log = _read_review_stream(spark, args)
    tables = _tables(spark, args)
    run_chain(
        review_log,
        args.output,
        tables,
        _build_job(args),
        args.now,
        _build_screening_rule(spark, args),
    )


def run_expire_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a review stream and serve statistics for valid reviews with 90-day retention."""
    review_log = _read_review_stream(spark, args)
    tables = _tables(spark, args, [args.feed])
    rule = _build_screening_rule(spark, args)
    run_expiring_chain(
        review_log, args.output, tables, _build_job(args), args.now, rule, args.feed
    )


def run_retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append retractions to OUTPUT for logged reviews that are missing from a complete crawl."""
    inputs = (
        (CRAWLS_SCHEMA, args.crawls),
        (FETCHES_SCHEMA, args.fetches),
        (REVIEW_LOG_SCHEMA, args.source),
    )
    DeletionFeed(spark, args.output).update(
        *(read_parquet(spark, *table) for table in inputs)
    )


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and screen fetched pages and serve the statistics in a single batch job."""
    fetches = read_parquet(spark, FETCHES_SCHEMA, args.source)
    backfill.backfill(
        fetches,
        args.output,
        _tables(spark, args),
        _resolve_now(args),
        _build_screening_rule(spark, args),
    )


def run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a screening model on the reviews and verdicts to date, and save it to OUTPUT."""
    review_log = read_parquet(spark, REVIEW_LOG_SCHEMA, args.source)
    fraud_labels = read_parquet(spark, FRAUD_LABELS_SCHEMA, args.verdicts)
    train_screening_model(
        review_log, fraud_labels, _resolve_now(args), args.output, args.fraud_percent
    )


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish reviews or statistics messages to Kafka topics."""
    topics = _topics(spark, args)
    job = _build_job(args)
    if args.topic:
        await_queries(
            publishing.publish_reviews(
                _read_review_stream(spark, args), topics, job, args.topic
            )
        )
    else:
        messages = _read_file_stream(spark, args, STATS_MESSAGES_SCHEMA)
        await_queries(
            *publishing.publish_statistics(messages, topics, job, args.feeds or FEEDS)
        )


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    queries = get_queries_by_name()
    if args.name not in queries:
        raise SystemExit(
            f"No query is named {args.name}. Choose from: {', '.join(queries)}."
        )
    result = queries[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


COMMANDS = {
    "crawl": (
        run_crawl,
        (*SERVICE_OPTIONS, "--courses", "--first-crawl-id", "--output"),
    ),
    "ingest": (run_ingest, ("--source", "--output", "--courses")),
    "screen": (run_screen, (*STREAM_OPTIONS, "--output", *SCREENING_OPTIONS)),
    "aggregate": (run_aggregate, (*STREAM_OPTIONS, "--screened", "--output", "--now")),
    "expire": (
        run_expire,
        (*STREAM_OPTIONS, "--screened", "--output", "--now", "--feed"),
    ),
    "serve": (run_serve, (*STREAM_OPTIONS, "--serving", "--feeds")),
    "chain": (
        run_whole_chain,
        (*STREAM_OPTIONS, "--output", "--serving", "--now", *SCREENING_OPTIONS),
    ),
    "expire-chain": (
        run_expire_chain,
        (
            *STREAM_OPTIONS,
            "--output",
            "--serving",
            "--now",
            "--feed",
            "--feeds",
            *SCREENING_OPTIONS,
        ),
    ),
    "retract": (run_retract, ("--source", "--crawls", "--fetches", "--output")),
    "backfill": (
        run_backfill,
        ("--source", "--output", "--serving", "--now", *SCREENING_OPTIONS),
    ),
    "train": (
        run_train,
        ("--source", "--verdicts", "--output", "--now", "--fraud-percent"),
    ),
    "publish": (run_publish, (*STREAM_OPTIONS, "--screened", "--topic", "--feeds")),
    "query": (run_query, ("name", "--data", "--save")),
}


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand on the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="starledger", description="Course review analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, screened=False, feeds=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starledger").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"starledger {args.command}"),
        args,
    )


def _build_job(args: argparse.Namespace) -> Job:
    slack = timedelta(minutes=args.slack_minutes)
    order_by_partition = args.order_by_partition or args.source.startswith(TOPIC_PREFIX)
    return Job(
        args.job_id,
        args.state,
        args.interval,
        slack,
        args.batch_bytes,
        order_by_partition,
    )


def _resolve_now(args: argparse.Namespace) -> datetime:
    return args.now or datetime.now(timezone.utc)


def _read_file_stream(
    spark: SparkSession,
    args: argparse.Namespace,
    schema: str,
    unordered_bytes: int | None = None,
) -> DataFrame:
    if LoadLog.is_at(spark, args.source):
        return LoadLog(spark, args.source, schema).stream(unordered_bytes)
    return stream_files(spark, args.source, schema, unordered_bytes=unordered_bytes)


def _read_review_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source.startswith(TOPIC_PREFIX):
        topic = args.source.removeprefix(TOPIC_PREFIX)
        return publishing.consume_reviews(_topics(spark, args), topic)
    if args.screened:
        return stream_valid(spark, args.source)
    return _read_file_stream(spark, args, REVIEW_LOG_SCHEMA)


def _topics(spark: SparkSession, args: argparse.Namespace) -> KafkaTopics:
    if not (args.brokers and args.registry):
        raise SystemExit("Kafka topics need --brokers and --registry.")
    return KafkaTopics(spark, args.brokers, args.registry)


def _build_screening_rule(
    spark: SparkSession, args: argparse.Namespace
) -> ScreeningRule:
    if args.model:
        return ScreeningModel(spark, args.model)
    bucket_fn = text_bucket if args.text_hash else record_bucket
    return partial(screen, fraud_percent=args.fraud_percent, bucket=bucket_fn)


def _tables(
    spark: SparkSession, args: argparse.Namespace, default_feeds: Sequence[str] = FEEDS
) -> ServingTables:
    feeds = args.feeds or default_feeds
    if not args.serving.startswith("jdbc:"):
        return ParquetTables(spark, args.serving, feeds)
    properties = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseTables(spark, args.serving, properties, feeds=feeds)
