"""Encode texts as token ids, tokenizing each distinct word only once.

A byte-level BPE tokenizer never merges the end of a word with the whitespace after it. Texts are
split at those boundaries, the distinct chunks are tokenized, and their ids are reassembled in the
original order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starledger.llm.ragged import RaggedArray
from starledger.llm.tasks import dictionary_encode, cache_per_worker

# Token ids in binary columns are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker memory budget for caching chunks and their token ids.
CACHE_BYTES = 24 << 20

Encoder = Callable[[pa.Array], RaggedArray]


def read_tokenizer(path: str | None = None) -> dict:
    """Load and validate a byte-level BPE tokenizer config, by default from ``TOKENIZER_DIR``.

    Truncation and padding are disabled. The file is read once and the config ships with the job.

    Raises:
        ValueError: If the tokenizer is not plain byte-level BPE, or modifies text before splitting.
    """
    file_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_config = json.loads(file_path.read_bytes()) | {
        "truncation": None,
        "padding": None,
    }
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer_config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or not all(map(_is_context_independent, tokenizer_config["added_tokens"]))
    ):
        raise ValueError(f"{file_path} is not a plain byte-level BPE tokenizer.")
    return tokenizer_config


def _is_context_independent(added_token: dict) -> bool:
    has_space = any(character.isspace() for character in added_token["content"])
    return not (
        has_space
        or added_token["lstrip"]
        or added_token["rstrip"]
        or added_token["single_word"]
    )


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def get_token_bytes(tokenizer_config: dict) -> RaggedArray:
    """Return the bytes of each token, indexed by token id. Unused ids have empty rows."""
    char_to_byte = {character: byte for byte, character in enumerate(byte_alphabet())}
    id_to_bytes = {
        added["id"]: added["content"].encode()
        for added in tokenizer_config["added_tokens"]
    }
    for token, token_id in tokenizer_config["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(
                char_to_byte[character] for character in token
            )
    return RaggedArray.of_bytes(
        pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())
    )


def make_library_encoder(
    spark: SparkSession, tokenizer_config: dict
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get a per-worker encoder backed by ``tokenizers``."""
    return cache_per_worker(
        spark, lambda: ChunkedEncoder(_LibraryChunkEncoder(tokenizer_config))
    )


def append_end_id(token_ids: RaggedArray, end_id: int) -> RaggedArray:
    """Append ``end_id`` to every row."""
    return RaggedArray.of_lengths(
        np.insert(token_ids.values, token_ids.offsets[1:], end_id),
        token_ids.lengths + 1,
    )


class ChunkedEncoder:
    """Encodes texts chunk by chunk, calling ``encode_chunks`` only for uncached chunks."""

    def __init__(self, encode_chunks: Encoder, memo_bytes: int = CACHE_BYTES) -> None:
        self._encode_chunks = encode_chunks
        self._memo_bytes = memo_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = RaggedArray.of_rows([], TOKEN_ID_DTYPE)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = _find_word_ends(text_bytes.values)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks, chunk_indices = dictionary_encode(
            RaggedArray(text_bytes.values, boundaries).to_bytes()
        )
        return (
            self._ids_of(chunks)
            .take(chunk_indices)
            .grouped(np.searchsorted(boundaries, text_bytes.offsets))
        )

    def _ids_of(self, chunks: pa.Array) -> RaggedArray:
        # Build the hash table on this block's chunks, since they are the smaller side.
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_rows = np.full(len(chunks), -1)
        cache_rows[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        uncached_chunks = chunks.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = self._ids.size + np.arange(len(uncached_chunks))
        token_ids = self._ids.followed_by(
            self._encode_chunks(uncached_chunks.cast(pa.string()))
        )
        if self._chunks.nbytes + self._ids.values.nbytes < self._memo_bytes:
            self._chunks, self._ids = (
                pa.concat_arrays([self._chunks, uncached_chunks]),
                token_ids,
            )
        return token_ids.take(cache_rows)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or line feed definitely follows non-whitespace."""
    space_offsets = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    # In UTF-8, multibyte whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    lead_bytes = data[space_offsets - 3]
    may_be_multibyte_space = (data[space_offsets - 2] == 0xC2) | (
        (lead_bytes >= 0xE1) & (lead_bytes <= 0xE3)
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[space_offsets] = (
        data[space_offsets - 1] > 0x20
    ) & ~may_be_multibyte_space
    return is_word_end


class _LibraryChunkEncoder:
    """Encodes short runs of chunks with ``tokenizers``, then splits the ids by byte length."""

    CHUNKS_PER_RUN = 32
    RUNS_PER_CALL = 16

    def __init__(self, tokenizer_config: dict) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
        self._token_bytes = get_token_bytes(tokenizer_config).lengths

    def __call__(self, chunks: pa.Array) -> RaggedArray:
        data, offsets = RaggedArray.of_bytes(chunks)
        # Adjacent chunks can share a run only if there is a valid split point between them.
        is_run_boundary = ~_find_word_ends(data)[offsets]
        is_run_boundary[:: self.CHUNKS_PER_RUN] = True
        runs = (
            RaggedArray(data, offsets[is_run_boundary])
            .to_bytes()
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            encoding
            for batch in batched(runs, self.RUNS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return RaggedArray(
            token_ids,
            np.cumsum(self._token_bytes[token_ids]).searchsorted(offsets, "right"),
        )
