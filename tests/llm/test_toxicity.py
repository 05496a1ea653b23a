"""Test the toxicity classifier on held-out documents."""

import numpy as np
import pytest

from starledger.llm import queries, toxicity
from starledger.llm.ftrl import FtrlOptimizer
from starledger.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def surround_with_filler(phrase, seed):
    filler = generate_random_words(30, seed, vocabulary=300)
    return " ".join([*filler[:15], phrase, *filler[15:]])


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic insults: a unigram, plus a bigram and a skip-gram of individually non-toxic words.
    toxic = ["blorg", "sour snail", "go {} away"]
    clean = ["snail and the sour", "away we go", "plain"]
    phrases = [(toxic + clean)[n % 6].format(f"u{n}") for n in range(600)]
    docs = documents(
        spark,
        [surround_with_filler(phrase, n) for n, phrase in enumerate(phrases)]
        + EDGE_CASE_TEXTS,
    )
    labels = [(n, int(n % 6 < 3)) for n in range(600)] + [
        (600, 0),
        (601, None),
        (None, 1),
        (0, 1),
    ]
    return toxicity.train(
        add_conflicting_columns(docs), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_l1_regularization_keeps_only_predictive_feature():
    rng = np.random.default_rng(0)
    features = rng.random((400, 50)) < 0.3
    examples = RaggedArray.of_rows([np.flatnonzero(row) for row in features], np.int64)
    weights, bias = FtrlOptimizer().fit(examples, features[:, 7], np.ones(50))
    assert np.flatnonzero(weights).tolist() == [7]
    assert bias < 0 < weights[7] + bias


def test_learns_unigrams_bigrams_and_skip_grams(spark, model):
    long_text = " ".join([*generate_random_words(100_000, 1, vocabulary=300), "blorg"])
    toxic = [
        surround_with_filler("«BLORG»!!", 1),
        surround_with_filler("sour snail", 2),
        surround_with_filler("go far away", 3),
        long_text,
    ]
    clean = [
        surround_with_filler("snail sour", 4),
        surround_with_filler("go away", 5),
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(documents(spark, (toxic + clean) * 2, [None] * 34))
    rows = toxicity.score(docs, model).collect()
    assert sorted(row.text for row in rows if row.toxicity >= 0.5) == sorted(toxic * 2)
    assert all(0 <= row.toxicity <= 1 and row.key == "mine" for row in rows)
    assert len(model.weights) < 20


def test_detects_unseen_toxic_word_by_stem(spark):
    # The synthetic insults share a stem, but each occurs only once.
    phrases = [f"zwörg{n}" if n % 4 == 0 else f"zebra{n}" for n in range(200)]
    docs = documents(
        spark, [surround_with_filler(phrase, n) for n, phrase in enumerate(phrases)]
    )
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    unseen = [
        surround_with_filler("Zwörgish", 1),
        surround_with_filler("zebras", 2),
        surround_with_filler("zwö", 3),
    ]
    scored_df = toxicity.score(documents(spark, unseen), toxicity.train(docs, labels))
    assert [row.doc_id for row in scored_df.where("toxicity >= 0.5").collect()] == [0]


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = documents(spark, ["one", "two"])
    for labels in ([], [(0, 0), (5, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        assert {row.toxicity for row in toxicity.score(docs, model).collect()} == {0}


def test_single_toxic_example_yields_no_toxic_predictions(spark):
    docs = documents(spark, [f"text {n}" for n in range(8)])
    labels = spark.createDataFrame([(n, int(n == 0)) for n in range(8)], LABELS_SCHEMA)
    model = toxicity.train(docs, labels)
    assert toxicity.score(docs, model).where("toxicity >= 0.5").isEmpty()


def test_empty_table(spark, model):
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_query_precision_and_recall_on_held_out_documents(spark, samples):
    sample_dir = str(samples / "sf0.1")
    scored_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    rows = scored_df.join(queries.read(spark, sample_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.85
    assert true_positives / sum(row.predicted for row in rows) > 0.95
