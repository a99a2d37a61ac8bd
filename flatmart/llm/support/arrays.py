"""NumPy utilities for hashing and ragged arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values by repeated doubling."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        array = _contiguous(array.cast(pa.large_binary()).fill_null(b""))
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build rows from numeric Arrow lists. Null lists become empty and null elements NaN."""
        array = _contiguous(array)
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def cut(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Build rows from possibly overlapping slices of `values`."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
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
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray | slice) -> "Ragged":
        """Select the given rows."""
        return Ragged.cut(self.values, self.starts[rows], self.lengths[rows])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by `mask`, preserving all rows."""
        indices = self.places(mask)
        return indices.holding(self.values[indices.values])

    def places(self, mask: np.ndarray) -> "Ragged":
        """Return the indices into `values` where `mask` is true, grouped by row."""
        indices = np.flatnonzero(mask)
        return Ragged(indices, np.searchsorted(indices, self.offsets))

    def merged(self, row_offsets: np.ndarray) -> "Ragged":
        """Merge each group of consecutive rows delimited by `row_offsets` into one row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def borders(self) -> np.ndarray:
        """Return a boolean mask of row boundaries, of length `len(values) + 1`."""
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with `ufunc`, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), dtype or self.values.dtype)
        result[non_empty] = ufunc.reduceat(
            self.values, self.starts[non_empty], dtype=dtype
        )
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = self.borders()
        is_run_start[1:-1] |= sorted_rows.values[1:] != sorted_rows.values[:-1]
        return sorted_rows.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to Arrow lists. Spark has no unsigned types, so uint64 is viewed as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """Build Arrow lists of structs from offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def _contiguous(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
