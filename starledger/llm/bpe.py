"""Byte-level BPE encoding using an inverted index of symbol pairs, and decoding.

Each task concatenates the distinct words in a block of its partition as linked lists of symbols,
and indexes each adjacent pair by its positions. Merges are then applied in ascending rank order.
Each merge is vectorized over all its positions, and the newly formed pairs are added to the index.
Only positions affected by a merge are visited, and no shuffle is needed.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from starledger.llm import tokens
from starledger.llm.documents import sanitized_text, with_column_computed_once
from starledger.llm.ragged import RaggedArray
from starledger.llm.tasks import map_in_blocks, cache_per_worker

_NONE = -1


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    The ids match the tokenizers library without added special tokens, truncation or padding.
    Special tokens that appear literally in a text map to their ids. Null and empty texts produce no
    ids. Rows are encoded independently, so duplicate rows and other columns are preserved.
    """
    tokenizer_config = tokens.read_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: tokens.ChunkedEncoder(MergeTable(tokenizer_config))
    )

    def encode_block(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        return RaggedArray(ids.values.view(np.int32), ids.offsets).to_lists()

    return with_column_computed_once(
        docs, "ids", map_in_blocks(encode_block, sanitized_text(), "array<int>")
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null list is treated as empty. Invalid UTF-8 bytes, such
    as those at the end of a truncated list, are replaced with U+FFFD.
    """
    tokenizer_config = tokens.read_tokenizer(tokenizer_path)
    get_token_bytes = cache_per_worker(
        encoded.sparkSession, lambda: tokens.get_token_bytes(tokenizer_config)
    )

    def decode_block(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = RaggedArray.of_lengths(
            id_lists.flatten().fill_null(_NONE).to_numpy(), lengths
        )
        ids = ids.where((ids.values >= 0) & (ids.values < get_token_bytes().size))
        texts = get_token_bytes().take(ids.values).grouped(ids.offsets)
        return pa.array(
            [row.tobytes().decode(errors="replace") for row in texts.rows()]
        )

    return with_column_computed_once(
        encoded, "decoded", map_in_blocks(decode_block, col("ids"), "string")
    )


class MergeTable:
    """A tokenizer's BPE merge rules, callable to encode a batch of text chunks.

    Pre-tokenization is delegated to the tokenizers library because it depends on the library's
    Unicode version. As in any trained table, a token must be created before a merge uses it.
    """

    def __init__(self, tokenizer_config: dict) -> None:
        vocabulary = tokenizer_config["model"]["vocab"]
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer_config["model"]["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.lefts, self.rights, self.merged = (
            np.array(rules, np.int32).reshape(-1, 3).T
        )
        pair_keys = _encode_pair_keys(self.lefts, self.rights)
        self._ranks = np.append(np.argsort(pair_keys), _NONE)
        self._pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self._byte_ids = np.array(
            [vocabulary[c] for c in tokens.byte_alphabet()], np.int32
        )
        self._added = {
            token["content"]: token["id"] for token in tokenizer_config["added_tokens"]
        }
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        keys = _encode_pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[indices] == keys, self._ranks[indices], _NONE)

    def __call__(self, chunks: pa.Array) -> RaggedArray:
        chunk_bytes = RaggedArray.of_bytes(chunks)
        lengths, added_ids = np.fromiter(self._words(chunks), np.dtype((np.int32, 2))).T
        words = RaggedArray.of_lengths(self._byte_ids[chunk_bytes.values], lengths)
        words.values[np.repeat(added_ids != _NONE, lengths)] = _NONE
        words.values[words.offsets[:-1][added_ids != _NONE]] = added_ids[
            added_ids != _NONE
        ]
        symbols = _PairIndex(self, words).merge_all()
        return RaggedArray(
            symbols.view(tokens.TOKEN_ID_DTYPE), chunk_bytes.offsets
        ).where(symbols != _NONE)

    def _words(self, chunks: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield each word's byte length and added-token id (-1 if it is not an added token)."""
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for part in self._around_added.split(chunk):
                if part in self._added:
                    yield len(part.encode()), self._added[part]
                else:
                    for word, _ in self._splitter.pre_tokenize_str(part):
                        yield len(word), _NONE


def _encode_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return (left_ids.astype(np.int64) << 32) | right_ids


class _PairIndex:
    """Words as linked lists of symbols, with an index from merge rank to pair start positions.

    A merge leaves stale positions under other ranks. They are dropped when that rank is processed.
    """

    def __init__(self, table: MergeTable, words: RaggedArray) -> None:
        num_symbols = len(words.values)
        self._table = table
        # Append a sentinel symbol that both ends of every word point to.
        self._symbols = np.append(words.values, np.int32(_NONE))
        self._next = np.arange(1, num_symbols + 2)
        self._previous = np.arange(-1, num_symbols)
        self._next[words.offsets[1:] - 1] = self._previous[words.offsets[:-1]] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(np.arange(num_symbols))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with -1 for those merged into a left neighbour."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        return self._symbols[:-1]

    def _merge(self, rank: int) -> None:
        left = self._table.lefts[rank]
        right = self._table.rights[rank]
        starts = np.concatenate(self._positions.pop(rank))
        starts = starts[self._symbols[starts] == left]
        starts = starts[self._symbols[self._next[starts]] == right]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.sort(starts))
        right_positions = self._next[starts]
        self._symbols[starts], self._symbols[right_positions] = (
            self._table.merged[rank],
            _NONE,
        )
        self._next[starts] = self._next[right_positions]
        self._previous[self._next[starts]] = starts
        affected = np.sort(np.concatenate([starts, self._previous[starts]]))
        self._file(affected[np.diff(affected, prepend=_NONE) > 0])

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one symbol, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        overlaps = np.append(False, self._next[starts[:-1]] == starts[1:])
        run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return starts[(indices - run_starts) % 2 == 0]

    def _file(self, starts: np.ndarray) -> None:
        """Index the pairs beginning at ``starts`` by merge rank."""
        ranks = self._table.ranks(
            self._symbols[starts], self._symbols[self._next[starts]]
        )
        order = np.argsort(ranks)
        ranks, starts = ranks[order], starts[order]
        rank_offsets = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        spans = pairwise([*rank_offsets.tolist(), len(ranks)])
        for rank, (begin, end) in zip(ranks[rank_offsets].tolist(), spans):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(starts[begin:end])
