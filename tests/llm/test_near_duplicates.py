"""Test MinHash near-duplicate clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm import minhash, near_duplicates, queries
from starledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import (
    documents,
    find_connected_components,
    generate_random_words,
    load_sample_texts,
    add_conflicting_columns,
)


def reference_duplicate_clusters(texts, shingle_size=3, threshold_pct=85):
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            hash(words[start : start + shingle_size]) for start in starts
        }

    def is_near_duplicate(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    component_ids = find_connected_components(list(texts), is_near_duplicate)
    return sorted(
        (n, len(shingles[n]), component_ids[n], n == component_ids[n]) for n in texts
    )


def replace_random_words(words, num_edits, seed):
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"e{seed % 3}" if n in edit_positions else word for n, word in enumerate(words)
    )


def test_odd_sketches_match_expected_distribution():
    hasher = minhash.MinHasher(1, 0.8)
    texts = [
        " ".join(f"{n}-{m}" for m in range(s, s + 90))
        for n in range(300)
        for s in (0, 10)
    ]
    sketches = np.array(hasher.sign(pa.array(texts)).field("sketch").to_pylist()).view(
        np.uint64
    )
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    expected_mean = minhash.odd_bits_distribution(0.8) @ np.arange(
        minhash.SKETCH_BITS + 1
    )
    assert hamming_distances.mean() == pytest.approx(expected_mean, rel=0.03)
    assert hamming_distances.max() <= hasher.max_odd_bits


def test_large_cluster_transitive_duplicates_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 30_000)
    base = generate_random_words(120, 1)
    chain = generate_random_words(400, 2)
    long = generate_random_words(60_000, 3)
    unique_words = [f"c{n}" for n in range(22)]
    texts = [replace_random_words(base, seed % 9, seed) for seed in range(300)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
    ]
    texts += [None, None, "", " \n", "Hi there", "hi\x0bTHERE ", "hi", "É", "é"]
    texts += [" ".join(long), replace_random_words(long, 50, 1)]
    random.Random(0).shuffle(texts)
    result = near_duplicate_classes(
        add_conflicting_columns(documents(spark, texts)), 3, 0.85
    )
    assert sorted(result.collect()) == reference_duplicate_clusters(
        dict(enumerate(texts))
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    words = generate_random_words(200, 1)
    text = " ".join(words)
    variant = replace_random_words(words, 1, 1)
    rows = [
        (None, text),
        (4, variant),
        (4, variant),
        (5, text),
        (5, "other"),
        (None, "alone"),
        (6, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, [r[1] for r in rows], [r[0] for r in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = sorted((row[:2] for row in deduplicated_df.collect()), key=str)
    assert actual == [(4, variant), (5, "other"), (6, None), (None, "alone")]


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, samples):
    result = queries.near_duplicate_documents(spark, str(samples / "sf0.01"))
    assert sorted(result.collect()) == reference_duplicate_clusters(
        load_sample_texts(samples, "sf0.01")
    )
