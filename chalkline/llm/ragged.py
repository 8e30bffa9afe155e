"""Ragged arrays backed by a single buffer, for vectorized NumPy processing of text batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Self:
        """Split a flat array into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> Self:
        """Copy a sequence of rows into a single buffer."""
        values = np.concatenate([np.asarray(row, dtype) for row in [(), *rows]])
        return cls.from_lengths(values, [len(row) for row in rows])

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> Self:
        """View the bytes of an Arrow string or binary array as ``dtype``. It must have no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[array.offset :][
            : len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of the given arrays in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.from_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def to_arrow(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying the values."""
        byte_offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each row independently, so other rows cannot affect floating-point rounding."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        sums = np.zeros(len(self), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def with_values(self, values: np.ndarray) -> Self:
        """Return an array with the given values and the same row offsets."""
        return type(self)(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values within each row by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at the given indices."""
        return self.from_arrow(self.to_arrow().take(indices), self.values.dtype)

    def joined(self, bounds: np.ndarray) -> Self:
        """Merge adjacent rows: output row ``i`` concatenates rows ``bounds[i]:bounds[i + 1]``."""
        return type(self)(self.values, self.offsets[bounds])

    def replaced(self, indices: np.ndarray, new_rows: Self) -> Self:
        """Return an array with the rows at ``indices`` replaced by ``new_rows``."""
        source_indices = np.arange(len(self))
        source_indices[indices] = len(self) + np.arange(len(new_rows))
        return (
            self.concatenate([self, new_rows]).take(source_indices)
            if len(new_rows)
            else self
        )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_chunk_slices(array: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of a string or binary array, each at most ``chunk_bytes`` plus one value."""
    starts = lengths_to_offsets(pc.binary_length(array).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(array)]))
