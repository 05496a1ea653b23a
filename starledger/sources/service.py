"""Review service clients that fetch a crawl's pages over HTTP or replay recorded responses."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlencode

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starledger.operators.joins import lookup_join
from starledger.operators.pages import PAGE_KEY
from starledger.schemas import FETCHES_SCHEMA

# fetch_id = request time in microseconds * MAX_CONNECTIONS + connection id.
MAX_CONNECTIONS = 1024


class ReviewService(Protocol):
    """Interface for fetching review pages."""

    def reply(self, requests: DataFrame) -> DataFrame:
        """Return the next responses to ``requests``, with schema ``schemas.FETCHES_SCHEMA``.

        Each request has ``crawl_id``, ``course_id``, ``page_no``, ``request_path``, the page's
        ``attempts`` so far, their ``last_fetch_id``, and ``earlier_attempts`` (those made by
        previous runs). A request may get zero or more responses, one per successive attempt.
        A crawl continues until no request gets a response.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays each page's recorded fetches in order until they are exhausted."""

    fetches: DataFrame

    def reply(self, requests: DataFrame) -> DataFrame:
        """Return the recorded fetches not yet replayed for the requested pages."""
        return (
            lookup_join(
                self.fetches, requests.select(*PAGE_KEY, "last_fetch_id"), PAGE_KEY
            )
            .where("last_fetch_id IS NULL OR fetch_id > last_fetch_id")
            .selectExpr(*self.fetches.columns)
        )


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """Send a GET request and return the response status and body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Rate-limited HTTP client that fetches pages on the executors.

    Requests are distributed across ``connections`` tasks, with a combined rate limit of
    ``requests_per_second``. A connection backs off for an extra ``error_pause`` seconds after a
    failure. Each run tries a page up to ``max_attempts`` times. Requests are sent in batches of
    ``chunk``, so an interrupted crawl loses at most one batch.
    """

    base_url: str
    parameters: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    requests_per_second: float = 5.0
    max_attempts: int = 20
    chunk: int = 2000
    error_pause: float = 0.5
    get: Callable[[str], tuple[int, str]] = http_get

    def __post_init__(self) -> None:
        if not 0 < self.connections <= MAX_CONNECTIONS:
            raise ValueError(f"connections must be from 1 to {MAX_CONNECTIONS}.")

    def reply(self, requests: DataFrame) -> DataFrame:
        """Fetch each page in the next batch once. Status and body are null on a transport error."""
        pending_df = requests.selectExpr("*", "attempts - earlier_attempts AS tries")
        sort_columns = ["tries", "crawl_id", desc("page_no")]
        return (
            pending_df.where(f"tries < {self.max_attempts}")
            .orderBy(*sort_columns)
            .limit(self.chunk)
            .repartition(self.connections)
            .sortWithinPartitions(*sort_columns)
            .select("crawl_id", "course_id", "page_no", "request_path")
            .mapInPandas(self._fetch, FETCHES_SCHEMA)
        )

    def _fetch(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        connection_id = TaskContext.get().partitionId()
        query_suffix = f"&{urlencode(self.parameters)}" if self.parameters else ""
        delay = self.connections / self.requests_per_second
        sent_at_us = 0
        for requests in batches:
            for request in requests.to_dict("records"):
                sent_at_us = max(sent_at_us + 1, time.time_ns() // 1000)
                try:
                    status, body = self.get(
                        self.base_url + request.pop("request_path") + query_suffix
                    )
                except (OSError, http.client.HTTPException):
                    status, body = None, None
                response = {
                    "fetch_id": sent_at_us * MAX_CONNECTIONS + connection_id,
                    "fetched_at": pd.Timestamp(sent_at_us, unit="us", tz="UTC"),
                    "http_status": status,
                    "body": body,
                }
                yield pd.DataFrame([request | response])
                time.sleep(delay if status == 200 else delay + self.error_pause)
