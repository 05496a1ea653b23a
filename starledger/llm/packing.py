"""Pack documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing
plan is built only from the histogram of chunk lengths, so its size depends on the sequence length
rather than the corpus size. Each chunk is assigned a slot by its rank among chunks of equal length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starledger.llm import tokens
from starledger.llm.documents import select_id_and_text
from starledger.llm.ragged import RaggedArray
from starledger.llm.tasks import iter_row_blocks
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences: ``used`` tokens in ``runs`` of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, repeats: int, packs: int) -> PackingPattern:
        """Return a pattern for ``packs`` sequences with ``repeats`` more chunks of ``length``."""
        runs = Counter(dict(self.runs)) + Counter({length: repeats})
        return PackingPattern(self.used + length * repeats, tuple(runs.items()), packs)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``. The result has one row per chunk:
    ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit integers), ``sequence_id`` (zero-based) and ``offset`` in that
    sequence. Other columns are dropped.

    A null or empty text yields one chunk containing only the end id. Rows with null or duplicate
    ids are packed too. Chunks of equal length are assigned in a deterministic pseudorandom order.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    chunks = materialize(
        _tokenize_and_split(docs, capacity, end_id, tokenizer_path), compression="zstd"
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = np.array(
        list(_iter_slots(shortest_pack_first(histogram, capacity))), np.int64
    )
    plan_columns = [
        "length",
        "first_rank",
        "last_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    plan = docs.sparkSession.createDataFrame(
        pa.table(list(slots.reshape(-1, 6).T), plan_columns)
    )

    rank = RunningAggregate("sum", "1L", ("length",))
    ranked = with_running_aggregates(
        chunks, ["xxhash64(doc_id, start)"], {"rank": rank}
    )
    # Safe to broadcast: at most two patterns per length, each with under sqrt(2 * capacity) runs.
    assigned = ranked.join(broadcast(plan), "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    return assigned.selectExpr(
        *chunks.columns,
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Compute packing patterns from a histogram that maps chunk length to chunk count.

    Chunks are assigned longest first to the shortest packs that have room. Remaining chunks start
    new packs holding as many as fit, which keeps packing efficient when one length dominates.
    """
    patterns: list[PackingPattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, 1, num_assigned))
            if num_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_assigned)
                )
            remaining -= num_assigned
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, packs in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and packs:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), packs),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one plan row per run of each pattern, with its chunk rank range and start position."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * pattern.packs
            yield length, first_rank, assigned_counts[
                length
            ], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += pattern.packs


def _tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens plus a remainder."""
    get_encoder = tokens.make_library_encoder(
        docs.sparkSession, tokens.read_tokenizer(tokenizer_path)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, "text"):
            token_ids = tokens.append_end_id(get_encoder()(block["text"]), end_id)
            chunk_counts = -(-token_ids.lengths // capacity)
            doc_indices = RaggedArray.of_lengths(
                np.repeat(np.arange(token_ids.size), chunk_counts), chunk_counts
            )
            starts = doc_indices.positions() * capacity
            chunk_offsets = np.append(
                token_ids.offsets[doc_indices.values] + starts, len(token_ids.values)
            )
            chunks = {
                "doc_id": block["doc_id"].take(doc_indices.values),
                "start": starts,
                "length": np.diff(chunk_offsets),
                "doc_tokens": token_ids.lengths[doc_indices.values],
                "ids": RaggedArray(token_ids.values, chunk_offsets).to_bytes(),
            }
            yield pa.record_batch(chunks)

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_partition, schema)
