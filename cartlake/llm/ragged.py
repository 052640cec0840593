"""Ragged arrays: variable-length sequences in one flat array, used for batches of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i] : offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, rows: Iterable[Sequence[int]], dtype: np.dtype) -> "Ragged":
        rows = list(rows)
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Return a read-only view of a string or binary array, treating nulls as empty."""
        if not len(column):
            return cls.from_lists([], dtype)
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def between(self, start: int, end: int) -> "Ragged":
        """Return the rows in the range ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def followed_by(self, other: "Ragged") -> "Ragged":
        lengths = np.concatenate([self.lengths, other.lengths])
        return Ragged.from_lengths(np.concatenate([self.values, other.values]), lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def windows(self, width: int) -> "Ragged":
        """Return the start positions of each row's sliding windows of ``width`` values."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged.from_lengths(concat_ranges(self.starts, counts), counts)

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array holding each row's values as raw bytes."""
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        rows = pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])
        return rows.cast(pa.binary())

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    result = np.repeat(starts - (np.cumsum(lengths, dtype=np.int64) - lengths), lengths)
    result += np.arange(len(result))
    return result


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Copy the given slices of ``values`` into a ragged array. Slices may overlap."""
    return Ragged.from_lengths(values[concat_ranges(starts, lengths)], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def chunk_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of fewer than ``size`` values, not counting each range's last row."""
    return pairwise(run_bounds(offsets[:-1] // size).tolist())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that every bit depends on all the others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values
