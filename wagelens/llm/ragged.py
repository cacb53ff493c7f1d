"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized text processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs ``(row, n)`` for each ``n`` in ``range(counts[row])``, as two arrays."""
    return np.repeat(np.arange(len(counts)), counts), span_indices(
        np.zeros_like(counts), counts
    )


def iter_batch_slices(row_sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized row gets its own."""
    offsets = lengths_to_offsets(row_sizes)
    start = 0
    while start < len(row_sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of an Arrow array, which must have no nulls."""
        _, offset_buffer, data_buffer = (
            large_array := array.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(large_array) + 1, 8 * large_array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8) -> "Ragged":
        """Create a ragged array by interpreting each row's raw bytes as ``dtype`` values."""
        lengths = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(rows), dtype), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[span_indices(starts, lengths)], lengths_to_offsets(lengths)
        )

    def merged(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate rows ``bounds[i]:bounds[i + 1]`` into output row ``i``."""
        return Ragged(self.values, self.offsets[bounds])

    def astype(self, dtype: DTypeLike) -> "Ragged":
        """Return the rows with their values cast to ``dtype``."""
        return Ragged(self.values.astype(dtype, copy=False), self.offsets)

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            lengths_to_offsets(self.lengths + 1),
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_bytes(self) -> list[bytes]:
        """Return the raw bytes of each row."""
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        raw = Ragged.from_binary(encoded.dictionary)
        distinct_rows = Ragged(
            raw.values.view(self.values.dtype), raw.offsets // self.values.itemsize
        )
        return distinct_rows, encoded.indices.to_numpy()
