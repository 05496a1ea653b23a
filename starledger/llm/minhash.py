"""Shingle sets and their MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash value. Values shared by
two sets cancel in the XOR of their sketches, so its popcount measures only their difference. For
similar sets, a 64-byte sketch is nearly as precise as the full kilobyte of MinHash values.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from starledger.llm import words
from starledger.llm.ragged import RaggedArray
from starledger.llm.tasks import iter_block_slices

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

# Probability that banding, or the sketch filter, misses a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-5

SIGNATURE_SCHEMA = "struct<n_shingles: bigint, fingerprint: binary, bands: array<bigint>, sketch: array<bigint>>"

# Text block size, chosen so that its shingles stay in the CPU cache across all permutations.
_CACHED_TEXT_BYTES = 400_000


class MinHasher:
    """Computes signatures for matching ``shingle_words``-gram sets at a Jaccard ``threshold``.

    Attributes:
        threshold: The minimum Jaccard similarity, as an exact fraction.
        band_rows: The maximum rows per band that keeps misses within ``FALSE_NEGATIVE_RATE``.
        max_odd_bits: The maximum Hamming distance between the sketches of a candidate pair.
    """

    def __init__(self, shingle_words: int, threshold: float) -> None:
        if shingle_words < 1 or not 0.1 <= threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold from 0.1 to 1."
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.band_rows = max(
            rows
            for rows in range(1, NUM_PERMUTATIONS + 1)
            if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows)
            <= FALSE_NEGATIVE_RATE
        )
        cdf = np.cumsum(odd_bits_distribution(threshold))
        self.max_odd_bits = int(cdf.searchsorted(1 - FALSE_NEGATIVE_RATE))

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's set of shingle hashes. A text with too few words is one shingle."""
        word_hashes = words.hash_whitespace_tokens(texts)
        *shorter_ngrams, shingles = words.hash_ngrams_by_order(
            word_hashes, self.shingle_words
        )
        is_shingle = word_hashes.positions() >= self.shingle_words - 1
        for order, ngrams in enumerate(shorter_ngrams, 1):
            ends = word_hashes.offsets[1:][word_hashes.lengths == order] - 1
            shingles[ends], is_shingle[ends] = ngrams[ends], True
        return (
            RaggedArray(shingles.view(np.int64), word_hashes.offsets)
            .where(is_shingle)
            .as_sets()
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct per text.

        The ``fingerprint`` field is a 128-bit hash of the full shingle set.
        """
        shingle_sets = self.shingles(texts)
        blocks = iter_block_slices(texts, _CACHED_TEXT_BYTES)
        minhashes = np.concatenate(
            [_compute_minhashes(shingle_sets, block) for block in blocks]
        )
        fields = {
            "n_shingles": shingle_sets.lengths,
            "fingerprint": [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
            "bands": _to_list_array(self._bands(minhashes)),
            "sketch": _to_list_array(_build_odd_sketches(minhashes)),
        }
        return pa.record_batch(fields).to_struct_array()

    def _bands(self, minhashes: np.ndarray) -> np.ndarray:
        truncated = minhashes[:, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % self.band_rows]
        return truncated.reshape(len(minhashes), -1, self.band_rows).sum(axis=2)


def odd_bits_distribution(similarity: float) -> np.ndarray:
    """Return the probability of each Hamming distance between two sketches at this similarity."""
    clear_probs = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * (1 - clear_probs), 1) + np.roll(pmf * clear_probs, -1)

    pmf = np.eye(1, SKETCH_BITS + 1)[0]
    for _ in range(NUM_PERMUTATIONS):
        pmf = similarity * pmf + (1 - similarity) * apply_bit_flip(apply_bit_flip(pmf))
    return pmf


def _compute_minhashes(shingle_sets: RaggedArray, block: slice) -> np.ndarray:
    """Return the MinHash values of each set in ``block``, hashed with their permutation ids."""
    offsets = shingle_sets.offsets[block.start : block.stop + 1]
    values = shingle_sets.values[offsets[0] : offsets[-1]].astype(np.uint32)
    is_nonempty = np.diff(offsets) > 0
    starts = (offsets[:-1] - offsets[0])[is_nonempty]
    permutation_ids = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    minima = np.zeros((len(is_nonempty), NUM_PERMUTATIONS), np.uint64)
    # Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    for i, multiplier in enumerate(
        words.extend_hashes(permutation_ids, permutation_ids).astype(np.uint32) | 1
    ):
        minima[is_nonempty, i] = np.minimum.reduceat(values * multiplier, starts)
    return words.extend_hashes(permutation_ids, minima)


def _build_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    sketches = np.zeros((len(minhashes), SKETCH_BITS // 64), np.uint64)
    rows = np.arange(len(minhashes))
    for bit_indices in (minhashes % np.uint64(SKETCH_BITS)).T:
        sketches[rows, bit_indices >> np.uint64(6)] ^= np.uint64(1) << (
            bit_indices & np.uint64(63)
        )
    return sketches


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return RaggedArray(matrix.ravel().view(np.int64), offsets).to_lists()
