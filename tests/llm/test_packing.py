"""Test histogram-based sequence packing and the assignment of documents to packing patterns."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starledger.llm import queries
from starledger.llm.packing import PackingPattern, pack_documents, shortest_pack_first
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)


def check_sequence_lengths(chunks):
    """Assert that chunks and sequence IDs are contiguous, and return each sequence's length."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_fills_shortest_packs_first():
    assert shortest_pack_first({7: 1, 6: 2, 3: 1, 2: 2}, capacity=10) == [
        PackingPattern(9, ((7, 1), (2, 1)), 1),
        PackingPattern(9, ((6, 1), (3, 1)), 1),
        PackingPattern(8, ((6, 1), (2, 1)), 1),
    ]


def test_single_length_histogram_fills_packs():
    assert shortest_pack_first({3: 10**12 + 1}, capacity=10) == [
        PackingPattern(9, ((3, 3),), 10**12 // 3),
        PackingPattern(6, ((3, 2),), 1),
    ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 1000)))
def test_packs_all_chunks_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 32
        )
        packed_counts.update(
            {length: repeats * pattern.packs for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_packs_edge_case_rows_without_losing_tokens(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, *["same text"] * 40]
    doc_ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), *[99] * 40]
    chunks = pack_documents(
        add_conflicting_columns(documents(spark, texts, doc_ids)), 16
    ).collect()
    expected = Counter(
        (doc_id, start, tuple(tokens[start : start + 16]), len(tokens))
        for doc_id, tokens in zip(doc_ids, (ids_of(text) + [1] for text in texts))
        for start in range(0, len(tokens), 16)
    )
    actual = (
        (c.doc_id, c.start, tuple(np.frombuffer(c.ids, "<u4")), c.doc_tokens)
        for c in chunks
    )
    assert Counter(actual) == expected
    assert max(check_sequence_lengths(chunks)) == 16


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_query_preserves_all_tokens_with_low_padding(spark, samples, ids_of):
    token_ids = {
        doc_id: ids_of(text) + [1]
        for doc_id, text in load_sample_texts(samples, "sf0.01").items()
    }
    chunks = queries.packed_sequences(spark, str(samples / "sf0.01")).collect()
    for chunk in chunks:
        chunk_tokens = token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk_tokens, "<u4"))
    lengths = check_sequence_lengths(chunks)
    assert sum(lengths) == sum(map(len, token_ids.values()))
    assert max(lengths) == 2048 and np.mean(lengths) > 0.98 * 2048
