"""Variable-length rows stored as flat value and offset arrays for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        offsets = lengths_to_offsets(list(map(len, rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list column, treating null rows as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column, which must not contain nulls."""
        binary_array = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary_array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
        offsets = lengths_to_offsets(lengths)
        values = np.repeat(starts - offsets[:-1], lengths)
        values += np.arange(offsets[-1])
        return cls(values, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        indices = RaggedArray.ranges(starts, self.offsets[1:][row_indices] - starts)
        return RaggedArray(self.values[indices.values], indices.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def merged(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate adjacent rows into groups bounded by the row indices in ``group_offsets``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.starts, other.offsets + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def as_sets(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in zip(self.starts.tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first[:-1])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialize each row's values as little-endian bytes."""
        values = np.ascontiguousarray(self.values, self.values.dtype.newbyteorder("<"))
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
