"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams and skip-grams.

A text's features are its distinct unigrams, bigrams and 1-skip bigrams. Spark counts them by label.
A feature's value is its log-count ratio (Wang and Manning, 2012) minus two standard errors, which
separates the few predictive features from millions of noisy ones. Weights are constrained to be
non-negative, so benign text around an insult cannot offset it. The L1 penalty leaves a few hundred
non-zero weights, which are broadcast for scoring.

Word stems that are frequent in a text are also features, which catches variants of an insult that
are missing from the training data. Long texts dilute stem frequencies, so the model is trained on
each example both with and without its stems.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, explode, xxhash64

from starledger.functions.sql import aliased_columns
from starledger.llm import words
from starledger.llm.documents import sanitized_text, with_column_computed_once
from starledger.llm.ftrl import FtrlOptimizer, sigmoid
from starledger.llm.ragged import RaggedArray
from starledger.llm.sampling import sample_by_hash
from starledger.llm.tasks import map_in_blocks, cache_per_worker
from starledger.scratch import materialize, working_tables
from starledger.session import get_shuffle_partitions

# Distances between the two words of a pair: 1 for bigrams, 2 for skip-grams.
PAIR_DISTANCES = (1, 2)

# A stem is a word prefix of one of these lengths. It is a feature of a text if at least STEM_SHARE
# of the text's words start with it.
STEM_LETTERS = (4, 6)
STEM_SHARE = 0.01


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their additive weights, and ``bias``, the log odds of empty text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 500_000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` that have a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses a deterministic sample of at most ``max_examples`` labelled documents, and up to
    ``max_features`` features with the highest document frequency in toxic texts. Null labels and
    ids are skipped. Texts are deduplicated and labelled toxic if any duplicate is. If there are no
    toxic examples, the model scores every text as 0.
    """
    spark = docs.sparkSession
    with working_tables(spark):
        sample = materialize(
            _sample_labelled_texts(docs, labels, max_examples).repartition(
                get_shuffle_partitions(spark)
            )
        )
        label_counts = dict(sample.groupBy("toxic").count().collect())
        if not label_counts.get(1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
        prior_odds = label_counts[1] / max(label_counts.get(0, 0), 1)
        features, feature_values = _select_features(sample, prior_odds, max_features)
        indices_col = _lookup_feature_indices(spark, features).alias("found")
        featurized = sample.select(
            xxhash64("text").alias("order"), "toxic", indices_col
        )
        examples = featurized.toArrow().sort_by("order")
    ngrams, stems = map(
        RaggedArray.of_lists, examples["found"].combine_chunks().flatten()
    )
    augmented_examples = ngrams.followed_by(_side_by_side([ngrams, stems]))
    weights, bias = optimizer.fit(
        augmented_examples, np.tile(examples["toxic"].to_numpy(), 2), feature_values
    )
    return ToxicityModel(
        features[weights > 0], (weights * feature_values)[weights > 0], bias
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity``, the probability that ``text`` as a whole is toxic.

    Only the text column is read. Null or empty text is scored from the bias alone. Rows are scored
    independently, so duplicates are preserved and other columns pass through unchanged.
    """
    get_indexer_and_model = cache_per_worker(
        docs.sparkSession, lambda: (_FeatureIndexer(model.features), model)
    )

    def score_block(texts: pa.Array) -> pa.Array:
        indexer, (_, weights, bias) = get_indexer_and_model()
        weight_sums = (
            np.bincount(indices.owners(), weights[indices.values], indices.size)
            for indices in indexer(texts)
        )
        return pa.array(sigmoid(sum(weight_sums) + bias))

    return with_column_computed_once(
        docs, "toxicity", map_in_blocks(score_block, sanitized_text(), "double")
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts. Only sampled texts are shuffled."""
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(toxic)"))
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample_by_hash(valid_labels, "doc_id", max_examples)), "doc_id")
        .groupBy(sanitized_text().alias("text"))
        .agg(*aliased_columns(toxic="max(toxic)"))
    )


def _select_features(
    sample: DataFrame, prior_odds: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features significantly more common in toxic texts, and their values."""
    toxic_freqs = (
        sample.where("toxic = 1")
        .select(
            explode(
                map_in_blocks(_extract_distinct_features, col("text"), "array<bigint>")
            )
        )
        .groupBy("col")
        .count()
        .where("count > 1")
        .orderBy(desc("count"), "col")
        .limit(max_features)
        .toArrow()
        .sort_by("col")
    )
    features = toxic_freqs["col"].to_numpy()
    toxic_counts = toxic_freqs["count"].to_numpy() + 1.0
    clean_freqs = (
        sample.where("toxic = 0")
        .select(_lookup_feature_indices(sample.sparkSession, features).alias("found"))
        .selectExpr("explode(found.ngrams || found.stems)")
        .groupBy("col")
        .count()
        .toArrow()
    )
    clean_counts = np.ones(len(features))
    clean_counts[clean_freqs["col"].to_numpy()] += clean_freqs["count"].to_numpy()
    feature_values = np.log(toxic_counts / clean_counts / prior_odds) - 2 * np.sqrt(
        1 / toxic_counts + 1 / clean_counts
    )
    return features[feature_values > 0], feature_values[feature_values > 0]


def _features(texts: pa.Array) -> tuple[list[RaggedArray], list[RaggedArray]]:
    """Return each text's feature hashes, grouped by n-gram type and by stem length."""
    tokenized = words.TokenizedTexts.at_punctuation(texts)
    text_words = tokenized.words()
    hashes = text_words.values
    positions = text_words.positions()
    ngrams = [RaggedArray(hashes.view(np.int64), text_words.offsets)]
    for distance in PAIR_DISTANCES:
        pair_hashes = words.extend_hashes(
            np.roll(hashes, distance) + np.uint64(distance), hashes
        )
        pairs_by_text = RaggedArray(pair_hashes.view(np.int64), text_words.offsets)
        ngrams.append(pairs_by_text.where(positions >= distance))
    stems = (
        tokenized.frequent_stems(stem_length, STEM_SHARE)
        for stem_length in STEM_LETTERS
    )
    return ngrams, [
        RaggedArray(values.view(np.int64), offsets) for values, offsets in stems
    ]


def _side_by_side(feature_groups: list[RaggedArray]) -> RaggedArray:
    """Concatenate each text's values across all feature groups."""
    merged_rows = map(np.concatenate, zip(*(group.rows() for group in feature_groups)))
    return RaggedArray.of_rows(list(merged_rows), feature_groups[0].values.dtype)


def _extract_distinct_features(texts: pa.Array) -> pa.Array:
    ngrams, stems = _features(texts)
    return _side_by_side(ngrams + stems).as_sets().to_lists()


def _lookup_feature_indices(spark: SparkSession, features: np.ndarray) -> Column:
    """Return a struct column with each text's ``ngrams`` and ``stems`` as ``features`` indices."""
    get_indexer = cache_per_worker(spark, lambda: _FeatureIndexer(features))

    def index_block(texts: pa.Array) -> pa.Array:
        index_lists = [indices.to_lists() for indices in get_indexer()(texts)]
        return pa.StructArray.from_arrays(index_lists, ["ngrams", "stems"])

    return map_in_blocks(
        index_block, col("text"), "struct<ngrams: array<int>, stems: array<int>>"
    )


class _FeatureIndexer:
    """Maps each text's n-grams and stems to distinct indices into the sorted ``features``."""

    SIEVE_SIZE = 1 << 22

    def __init__(self, features: np.ndarray) -> None:
        self._features = features
        self._sieve = np.zeros(self.SIEVE_SIZE, bool)
        self._sieve[features & (self.SIEVE_SIZE - 1)] = True

    def __call__(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        ngrams, stems = _features(texts)
        return self._places(ngrams), self._places(stems)

    def _places(self, feature_groups: list[RaggedArray]) -> RaggedArray:
        hits = []
        for group in feature_groups:
            candidates = np.flatnonzero(
                self._sieve[group.values & (self.SIEVE_SIZE - 1)]
            )
            feature_indices = self._features[:-1].searchsorted(group.values[candidates])
            row_indices = group.offsets.searchsorted(candidates, "right") - 1
            hits.append(
                (row_indices << 32 | feature_indices)[
                    self._features[feature_indices] == group.values[candidates]
                ]
            )
        hits = np.sort(np.concatenate(hits))
        hits = hits[np.diff(hits, prepend=-1) > 0]
        hits_per_text = np.bincount(hits >> 32, minlength=feature_groups[0].size)
        return RaggedArray.of_lengths(hits.astype(np.int32), hits_per_text)
