"""Test Stupid Backoff scores against a reference implementation."""

import math
from collections import Counter

import pytest

from starledger.llm import queries
from starledger.llm.backoff import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    load_sample_texts,
    add_conflicting_columns,
)


def words_of(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(
                words[start : start + size] for start in range(len(words) - size + 1)
            )
    return counts


def reference_backoff_score(text, counts, held_out_counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] - held_out_counts[()] + 1)
        if counts[ngram] > held_out_counts[ngram]:
            return (counts[ngram] - held_out_counts[ngram]) / (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            )
        return 0.4 * score_ngram(ngram[1:])

    words = words_of(text)
    return sum(
        math.log10(score_ngram(words[max(0, n - order) : n]))
        for n in range(1, len(words) + 1)
    )


def compute_leave_one_out_scores(texts, order):
    counts = count_ngrams(texts, order)
    return [
        reference_backoff_score(text, counts, count_ngrams([text], order), order)
        for text in texts
    ]


def test_scores_match_hand_computed_values(spark):
    corpus = documents(spark, ["a b c", "A b d", "b c"])
    docs = documents(spark, ["a b c d zzz"])
    [row] = score_documents(docs, corpus, slices=2).collect()
    expected = math.log10(2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 / 8) * (0.4**3 / 9))
    assert row == (0, 5, pytest.approx(expected), pytest.approx(10 ** (-expected / 5)))


@pytest.mark.parametrize(("order", "slices"), [(1, 1), (4, 3)])
def test_leave_one_out_scores_match_reference_on_edge_cases(spark, order, slices):
    texts = [
        " ".join(generate_random_words(5 * n, n, vocabulary=12)) for n in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[9],
        " ".join(generate_random_words(50_000, 0, vocabulary=40)),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, [None, 1] + [2] * (len(texts) - 2))
    )
    rows = score_documents(docs, order=order, slices=slices).collect()
    expected = sorted(compute_leave_one_out_scores(texts, order))
    assert sorted(row.log10_score for row in rows) == pytest.approx(expected)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in rows)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, slices=1).collect() == []
    [row] = score_documents(documents(spark, ["word"]), empty_df, slices=1).collect()
    assert row.log10_score == pytest.approx(math.log10(0.4))


def test_query_matches_reference(spark, samples):
    texts = load_sample_texts(samples)
    rows = queries.backoff_scores(spark, str(samples / "sf0.001")).collect()
    expected = dict(zip(texts, compute_leave_one_out_scores(list(texts.values()), 3)))
    assert {row.doc_id: row.log10_score for row in rows} == pytest.approx(expected)
