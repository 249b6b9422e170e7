"""Ragged arrays backed by a flat NumPy array, for vectorised operations on batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Self:
        """Build rows by copying spans of ``values``. The spans may overlap."""
        return cls.of_lengths(values[concat_ranges(starts, lengths)], lengths)

    @classmethod
    def of_bytes(cls, column: ArrowColumn, dtype: DTypeLike = np.uint8) -> Self:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        array = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_code_points(cls, column: ArrowColumn) -> Self:
        """Decode a column of valid UTF-8 strings into code points. Nulls become empty rows."""
        utf32 = str(cls.of_bytes(column).values.data, "utf-8").encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32, np.uint32),
            pc.utf8_length(column).fill_null(0).to_numpy(),
        )

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> Self:
        """Convert a column of numeric lists. Null lists become empty rows and null elements become -1."""
        array = _combine_chunks(column)
        return cls.of_lengths(
            array.flatten().fill_null(-1).to_numpy(),
            array.value_lengths().fill_null(0).to_numpy(),
        )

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

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> Self:
        return self.of_spans(self.values, self.starts[indices], self.lengths[indices])

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean ``mask``, preserving every row."""
        positions = np.flatnonzero(mask)
        return type(self)(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def sums(self, weights: np.ndarray, dtype: DTypeLike = np.float64) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.starts[non_empty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        offsets = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), pa.array(self.values)
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of ``keys`` changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements with equal ``keys``."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of keys from 0 to 2**32 - 1, several times faster than NumPy's own."""
    packed = keys.astype(np.uint64)
    packed <<= 32
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= 2**32 - 1
    return packed.view(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices with a total size of about ``limit``, overshooting by less than their last element."""
    starts, lengths = find_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
