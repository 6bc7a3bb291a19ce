"""Ragged arrays: variable-length rows in a flat NumPy array, using Arrow's list and string layout."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(
        cls, array: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> Ragged:
        """Return a view of each string or binary value's bytes, reinterpreted as ``dtype``."""
        is_large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
            array.type
        )
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
            array.offset :
        ][: len(array) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]).astype(np.int64) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.ListArray) -> Ragged:
        """Convert an Arrow list array, treating null lists as empty rows."""
        return cls.of_lengths(
            array.flatten().to_numpy(), array.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def interleave(cls, mask: np.ndarray, first: Ragged, second: Ragged) -> Ragged:
        """Interleave rows, taking the next from ``first`` where ``mask`` is true and from ``second`` otherwise."""
        combined = cls.of_lengths(
            np.append(first.values, second.values),
            np.append(first.lengths(), second.lengths()),
        )
        return combined.take(
            np.where(mask, mask.cumsum(), len(first) + (~mask).cumsum()) - 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position (inclusive) to the end of its row."""
        return np.repeat(self.offsets[1:], self.lengths()) - np.arange(len(self.values))

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving all rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def take(self, row_indices: np.ndarray) -> Ragged:
        starts = self.offsets.take(row_indices)
        lengths = self.offsets[1:].take(row_indices) - starts
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return Ragged(self.values.take(positions), offsets)

    def expand(self, lookup_table: Ragged) -> Ragged:
        """Replace each value with the row of ``lookup_table`` at that index."""
        expanded = lookup_table.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def split_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges that exceed ``target_size`` by at most the size of their last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))
