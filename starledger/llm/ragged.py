"""Ragged arrays for operator tasks: variable-length rows stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> RaggedArray:
        """Build from a sequence of arrays, one per row."""
        values = np.concatenate([np.empty(0, dtype), *rows])
        return cls.of_lengths(values, [len(row) for row in rows])

    @classmethod
    def of_lists(cls, list_array: pa.Array) -> RaggedArray:
        """Build from an Arrow list array. Nulls become empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(list_array.flatten().to_numpy(), lengths)

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Reinterpret an Arrow string or binary array as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        value_indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        value_indices += np.arange(len(value_indices))
        return RaggedArray.of_lengths(self.values[value_indices], lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return RaggedArray(
            self.values[mask], np.concatenate([[0], np.cumsum(mask)])[self.offsets]
        )

    def as_sets(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_array.rows():
            row.sort()
        is_first_occurrence = sorted_array.values != np.roll(sorted_array.values, 1)
        is_first_occurrence[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_array.where(is_first_occurrence)

    def grouped(self, group_offsets: np.ndarray) -> RaggedArray:
        """Merge adjacent rows. ``group_offsets`` lists each group's first row, then ``size``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Concatenate these rows with the rows of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).cast(
            pa.binary()
        )
