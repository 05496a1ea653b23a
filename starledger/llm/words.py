"""Vectorized 64-bit hashing of words and n-grams over blocks of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starledger.llm.ragged import RaggedArray
from starledger.llm.tasks import dictionary_encode


class TokenizedTexts(NamedTuple):
    """A block of texts as a vocabulary (``spellings``) and per-text word indices (``numbers``)."""

    spellings: pa.Array
    numbers: RaggedArray

    @classmethod
    def at_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        vocabulary, indices = dictionary_encode(word_lists.flatten())
        word_ids = RaggedArray.of_lengths(
            indices, word_lists.value_lengths().to_numpy()
        )
        return cls(
            vocabulary,
            word_ids.where(pc.binary_length(vocabulary).to_numpy()[indices] > 0),
        )

    @classmethod
    def at_punctuation(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of letters and digits."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
        )
        return cls.at_spaces(normalized)

    def words(self) -> RaggedArray:
        """Return the word hashes of each text."""
        return RaggedArray(
            _hash_words(self.spellings)[self.numbers.values], self.numbers.offsets
        )

    def frequent_stems(self, stem_length: int, min_fraction: float) -> RaggedArray:
        """Return the hashes of each text's frequent stems.

        A stem is a word prefix of ``stem_length`` characters. It is frequent if at least
        ``min_fraction`` of the text's words start with it.
        """
        stems, word_to_stem = dictionary_encode(
            pc.utf8_slice_codeunits(self.spellings, 0, stem_length)
        )
        has_stem = pc.utf8_length(self.spellings).to_numpy() >= stem_length
        word_ids = self.numbers.where(has_stem[self.numbers.values])
        keys = word_ids.owners() << 32 | word_to_stem[word_ids.values]
        keys, counts = np.unique(keys, return_counts=True)
        keys = keys[counts >= min_fraction * self.numbers.lengths[keys >> 32]]
        hashes = _hash_words(stems)[keys.astype(np.int32)] + np.uint64(stem_length)
        return RaggedArray.of_lengths(
            hashes, np.bincount(keys >> 32, minlength=word_ids.size)
        )


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and hash the tokens, lowercasing ASCII letters first."""
    return TokenizedTexts.at_spaces(texts).words()


def _hash_words(vocabulary: pa.Array) -> np.ndarray:
    encoded = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next word's hash to hash the extended sequence."""
    # Uses the increment and finalizer of the SplitMix64 generator.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams_by_order(word_hashes: RaggedArray, max_order: int) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each word, for n from 1 to ``max_order``.

    An entry is valid only where the word's position in its text is at least n - 1.
    """
    ngram_hashes = [word_hashes.values]
    while len(ngram_hashes) < max_order:
        ngram_hashes.append(
            extend_hashes(np.roll(ngram_hashes[-1], 1), word_hashes.values)
        )
    return ngram_hashes
