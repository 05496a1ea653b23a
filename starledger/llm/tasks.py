"""Helpers for Python tasks: processing in bounded-size blocks and per-worker model caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# A task processes about BLOCK_BYTES of input at a time, or one row if that is larger. Each row
# counts as at least MIN_ROW_BYTES, which caps rows per block and so bounds per-row allocations.
BLOCK_BYTES = 4 << 20
MIN_ROW_BYTES = 1024


def iter_block_slices(
    array: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` over a string or list array, without splitting rows."""
    if pa.types.is_list(array.type):
        row_sizes = pc.multiply(array.value_lengths(), array.type.value_type.byte_width)
    else:
        row_sizes = pc.binary_length(array)
    row_sizes = np.maximum(row_sizes.fill_null(0).to_numpy(), MIN_ROW_BYTES)
    block_ids = (np.cumsum(row_sizes) - row_sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(array)]))


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the byte size of ``column``."""
    return (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch[column], block_bytes)
    )


def map_in_blocks(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, one block at a time."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(batch):
                yield func(batch[block])

    return arrow_udf(apply_to_blocks, return_type)(column)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker.

    Everything ``factory`` captures is broadcast with it, so the caller must bound its size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
        return cache["value"]

    return get_or_create


def dictionary_encode(array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each element's index into it."""
    encoded = array.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
