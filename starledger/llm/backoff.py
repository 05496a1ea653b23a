"""Stupid-backoff language model scores (Brants et al., 2007), computed with joins.

No task loads the full model. The corpus is tokenized once into blocks of documents. Each block is
exploded into its distinct n-grams, so even the most frequent word occurs once per block, which
avoids key skew. The n-grams are hash-partitioned into shards of bounded size. Each shard is
aggregated into its part of the count table, which is joined to the same shard's exploded n-grams.
The counts are then regrouped by block, where the scores are summed per document.

A block's n-grams for one shard are shuffled as a single row of sorted arrays, because shuffling a
row per n-gram costs more than all the scoring. The data is still several times larger than the
input text, so shards are processed in slices, with only one slice's shuffle on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from starledger.llm import words
from starledger.llm.documents import select_id_and_text
from starledger.llm.ragged import RaggedArray
from starledger.llm.tasks import dictionary_encode, iter_row_blocks
from starledger.scratch import materialize, working_tables
from starledger.session import get_shuffle_partitions

# Each token table row holds a whole block, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

# Approximate upper bound on the n-grams aggregated into one shard of the count table.
NGRAMS_PER_SHARD = 1 << 21

# Hash of the empty n-gram, whose count is the total number of words.
_TOTAL_WORDS_KEY = 0


class _DocumentBlock(NamedTuple):
    """A block of documents, stored as ids and word hashes."""

    doc_ids: pa.Array
    words: RaggedArray

    @classmethod
    def of_row(cls, row: pa.StructScalar) -> _DocumentBlock:
        vocabulary = np.frombuffer(row["vocabulary"].as_buffer(), np.uint64)
        hashes = vocabulary[np.frombuffer(row["tokens"].as_buffer(), np.int32)]
        lengths = row["lengths"].values.to_numpy()
        return cls(row["doc_ids"].values, RaggedArray.of_lengths(hashes, lengths))

    def to_row(self) -> pa.RecordBatch:
        vocabulary, tokens = dictionary_encode(pa.array(self.words.values))
        row = {
            "doc_ids": pa.ListArray.from_arrays([0, len(self.doc_ids)], self.doc_ids),
            "lengths": [self.words.lengths],
            "vocabulary": [vocabulary.to_numpy().tobytes()],
            "tokens": [tokens.tobytes()],
        }
        return pa.record_batch(row)

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram hashes in text order, for each n from 1 to ``order``."""
        positions = self.words.positions()
        ngrams_by_order = enumerate(words.hash_ngrams_by_order(self.words, order))
        return [
            hashes[positions >= context_length].view(np.int64)
            for context_length, hashes in ngrams_by_order
        ]


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    slices: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for each document.

    The model counts all n-grams in ``corpus`` of up to ``order`` words. Without a corpus it uses
    ``docs`` with leave-one-out scoring, since each document would otherwise predict itself
    perfectly. Text is tokenized on ASCII whitespace, and A to Z are lowercased.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's
    context, multiplied by ``backoff`` for each context word dropped. An out-of-vocabulary word
    backs off once more, to ``1 / (N + 1)``, where N is the model's total word count. ``slices``
    does not affect the scores.

    A null, empty or blank text has no words, a score of 0 and a null perplexity. Each row is
    treated as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    if order < 1 or slices < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "Order and slices must be positive, and the backoff factor in (0, 1]."
        )
    with working_tables(docs.sparkSession) as materialize_result:
        blocks = _tokenize_into_blocks(docs)
        model_blocks = None if corpus is None else _tokenize_into_blocks(corpus)
        num_shards = _choose_shard_count([blocks, model_blocks], order, slices)
        slice_counts = []
        for slice_index in range(slices):
            shard_range = range(
                slice_index * num_shards // slices,
                (slice_index + 1) * num_shards // slices,
            )
            ngrams = _explode_ngrams(blocks, order, num_shards, shard_range)
            if model_blocks is None:
                # N-grams unique to one block are counted locally when that block is scored.
                counts = _aggregate_ngram_counts(ngrams, min_blocks=2)
            else:
                counts = _aggregate_ngram_counts(
                    _explode_ngrams(model_blocks, order, num_shards, shard_range),
                    min_blocks=1,
                )
            slice_counts.append(
                materialize(_join_ngram_counts(ngrams, counts), compression="zstd")
            )

        def score_block(rows: pa.Table, counts: pa.Table) -> pa.Table:
            block = _DocumentBlock.of_row(rows.to_struct_array()[0])
            return _score_block(
                block, counts, num_shards, order, backoff, leave_one_out
            )

        leave_one_out = corpus is None
        counts_by_block = reduce(DataFrame.union, slice_counts).groupBy("block")
        cogrouped = blocks.groupBy("block").cogroup(counts_by_block)
        scored = materialize_result(
            cogrouped.applyInArrow(
                score_block, "doc_id long, n_words long, log10_score double"
            )
        )
    return scored.selectExpr(
        "*", "pow(10, try_divide(-log10_score, n_words)) AS perplexity"
    )


def _tokenize_into_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and materialize one row per block, each with a unique id."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_blocks(batches, "text"):
            yield _DocumentBlock(
                rows["doc_id"], words.hash_whitespace_tokens(rows["text"])
            ).to_row()

    schema = (
        "doc_ids array<long>, lengths array<long>, vocabulary binary, tokens binary"
    )
    blocks = select_id_and_text(docs).mapInArrow(tokenize, schema)
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()),
        **_LARGE_ROW_WRITE_OPTIONS,
    )


def _choose_shard_count(tables: list[DataFrame | None], order: int, slices: int) -> int:
    """Choose enough shards to bound shard size and keep every task busy in each slice."""
    word_count_expr = (
        "coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)"
    )
    max_word_count = max(
        table.selectExpr(word_count_expr).first()[0]
        for table in tables
        if table is not None
    )
    return max(
        max_word_count * order // NGRAMS_PER_SHARD + 1,
        2 * slices * get_shuffle_partitions(tables[0].sparkSession),
    )


def _assign_shards(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign shards by equal-width hash range, so sorted n-grams are also sorted by shard."""
    return ((ngrams >> 32) + (1 << 31)) * num_shards >> 32


def _explode_ngrams(
    blocks: DataFrame, order: int, num_shards: int, shard_range: range
) -> DataFrame:
    """Emit sorted distinct ``grams`` and their ``counts`` per block and shard in ``shard_range``."""
    first_shard = shard_range[0]
    last_shard = shard_range[-1]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            block = _DocumentBlock.of_row(row)
            all_ngrams = np.concatenate([[_TOTAL_WORDS_KEY], *block.ngrams(order)])
            shard_ids = _assign_shards(all_ngrams, num_shards)
            ngrams, counts = np.unique(
                all_ngrams[(shard_ids >= first_shard) & (shard_ids <= last_shard)],
                return_counts=True,
            )
            counts[ngrams == _TOTAL_WORDS_KEY] = len(block.words.values)
            shard_ids, shard_sizes = np.unique(
                _assign_shards(ngrams, num_shards), return_counts=True
            )
            columns = {
                "shard": shard_ids,
                "block": np.full(len(shard_ids), row["block"].as_py()),
                "grams": RaggedArray.of_lengths(ngrams, shard_sizes).to_bytes(),
                "counts": RaggedArray.of_lengths(
                    counts.astype(np.int32), shard_sizes
                ).to_bytes(),
            }
            yield pa.record_batch(columns)

    schema = "shard long, block long, grams binary, counts binary"
    return blocks.mapInArrow(explode, schema).repartition("shard")


def _aggregate_ngram_counts(ngrams: DataFrame, min_blocks: int) -> DataFrame:
    """Return sorted ``grams`` and ``totals`` per shard, for n-grams in ``min_blocks`` or more blocks."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        hashes = _decode_arrays(rows["grams"], np.int64).values
        sort_indices = np.argsort(hashes)
        hashes = hashes[sort_indices]
        counts = _decode_arrays(rows["counts"], np.int32).values[sort_indices]
        group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        totals = np.add.reduceat(counts, group_starts, dtype=np.int64)
        meets_min_blocks = np.diff(group_starts, append=len(hashes)) >= min_blocks
        columns = {
            "grams": [hashes[group_starts[meets_min_blocks]].tobytes()],
            "totals": [totals[meets_min_blocks].tobytes()],
        }
        return pa.table({"shard": rows["shard"][:1], **columns})

    return ngrams.groupBy("shard").applyInArrow(
        sum_counts, "shard long, grams binary, totals binary"
    )


def _join_ngram_counts(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join n-grams to their ``totals`` within each shard, using 0 for unmatched n-grams."""

    def join_shard(rows: pa.Table, count_table: pa.Table) -> pa.Table:
        lookup_keys = _decode_arrays(rows["grams"], np.int64)
        model_keys, totals = (
            _decode_arrays(count_table[name], np.int64).values
            for name in ("grams", "totals")
        )
        indices = model_keys.searchsorted(lookup_keys.values)
        joined_totals = np.append(totals, 0)[indices] * (
            np.append(model_keys, 0)[indices] == lookup_keys.values
        )
        downcast_totals = joined_totals.astype(
            np.min_scalar_type(joined_totals.max(initial=0))
        )
        encoded_totals = RaggedArray(downcast_totals, lookup_keys.offsets).to_bytes()
        return rows.select(["block", "shard"]).append_column("totals", encoded_totals)

    cogrouped = ngrams.groupBy("shard").cogroup(counts.groupBy("shard"))
    return cogrouped.applyInArrow(join_shard, "block long, shard long, totals binary")


def _decode_arrays(column: pa.ChunkedArray, dtype: type) -> RaggedArray:
    return RaggedArray.of_bytes(column.combine_chunks(), dtype)


def _score_block(
    block: _DocumentBlock,
    model_counts: pa.Table,
    num_shards: int,
    order: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    """Sum log scores per document, given the model's counts for the block's n-grams."""
    ngrams_by_order = block.ngrams(order)
    ngrams, local_counts = np.unique(
        np.concatenate([[_TOTAL_WORDS_KEY], *ngrams_by_order]), return_counts=True
    )
    local_counts[ngrams == _TOTAL_WORDS_KEY] = len(block.words.values)
    _, shard_sizes = np.unique(_assign_shards(ngrams, num_shards), return_counts=True)
    totals_by_shard = zip(
        _decode_arrays(model_counts.sort_by("shard")["totals"], np.uint8).rows(),
        shard_sizes,
        strict=True,
    )
    totals = np.concatenate(
        [row.view(f"u{len(row) // size}") for row, size in totals_by_shard]
    )
    totals = np.maximum(totals.astype(np.int64), local_counts * leave_one_out)

    doc_indices = block.words.owners()
    positions = block.words.positions()
    lengths = block.words.lengths
    context_counts = (
        totals[ngrams == _TOTAL_WORDS_KEY] - lengths[doc_indices] * leave_one_out
    )
    ratios = 1 / (context_counts + 1)
    matched_orders = np.zeros(len(doc_indices), np.int64)
    for context_length, hashes in enumerate(ngrams_by_order):
        has_context = positions >= context_length
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        counts = np.zeros(len(doc_indices), np.int64)
        counts[has_context] = totals[ngrams.searchsorted(unique_hashes)][
            inverse_indices
        ]
        if leave_one_out:
            counts[has_context] -= _count_occurrences(
                doc_indices[has_context] * len(unique_hashes) + inverse_indices
            )
        np.divide(
            counts,
            context_counts,
            out=ratios,
            where=(counts > 0) & (context_counts > 0),
        )
        matched_orders += counts > 0
        context_counts = np.roll(counts, 1)

    backoff_steps = np.minimum(positions + 1, order) - matched_orders
    word_scores = np.log10(ratios) + backoff_steps * math.log10(backoff)
    doc_scores = np.bincount(doc_indices, word_scores, len(lengths)).astype(np.float64)
    return pa.table(
        {"doc_id": block.doc_ids, "n_words": lengths, "log10_score": doc_scores}
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each element, aligned with ``values``."""
    _, inverse_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return counts[inverse_indices]
