"""Test pair-indexed BPE and chunked encoding against the tokenizers library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm import bpe, queries, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    load_sample_texts,
    add_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'ll",
    "the",
    "aa",
    "0",
    "é",
    "\u2003",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def encoders(spark):
    definition = tokens.read_tokenizer()
    small_cache_encoder = tokens.ChunkedEncoder(
        bpe.MergeTable(definition), memo_bytes=2000
    )
    return small_cache_encoder, tokens.make_library_encoder(spark, definition)()


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_library_for_arbitrary_texts(encoders, ids_of, texts):
    for encoder in encoders:
        assert encoder(pa.array(texts)).to_lists().to_pylist() == list(
            map(ids_of, texts)
        )


def test_round_trip_preserves_edge_case_rows(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(60_000, seed=1)),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, [None] + [1] * (len(texts) - 1))
    )
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded, row.key) == (
            ids_of(row.text),
            row.text or "",
            "mine",
        )


def test_decode_handles_truncated_characters_and_unknown_ids(spark, tokenizer, ids_of):
    truncated_ids = ids_of("ok 日本")[:-1]
    input_rows = [(0, truncated_ids), (1, [64, None, -5, 999_999, 65]), (2, None)]
    rows = (
        bpe.decode(spark.createDataFrame(input_rows, "n int, ids array<int>"))
        .orderBy("n")
        .collect()
    )
    assert [row.decoded for row in rows] == [tokenizer.decode(truncated_ids), "ab", ""]


def test_empty_table(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_query_digests_match_reference(spark, samples, ids_of):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := ids_of(text)),
            compute_digest(",".join(map(str, ids))),
            compute_digest(text),
        )
        for doc_id, text in load_sample_texts(samples).items()
    ]
    result = queries.bpe_round_trip(spark, str(samples / "sf0.001"))
    assert sorted(result.collect()) == sorted(expected)
