"""NumPy data structures for processing texts, token IDs and hashes within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_rows(rows: Sequence[np.ndarray], dtype: type) -> RaggedArray:
        """Build a ragged array by concatenating one array per row."""
        return RaggedArray(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @staticmethod
    def of_texts(texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
        binary = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return RaggedArray(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``row_indices``, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(offsets[-1])
        return RaggedArray(self.values[positions], offsets)

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Return a new array with the rows of ``other`` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def to_longs(self) -> pa.Array:
        """Convert rows of 64-bit hashes to an Arrow array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(np.int64)
        )

    def to_binary(self) -> pa.Array:
        """Convert the bytes of each row to an Arrow array matching Spark's ``binary``."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = columns[0][1:] != columns[0][:-1]
    for values in columns[1:]:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


class HashIndex:
    """An index of sorted 64-bit hashes. A prefilter on the leading bits skips the binary search for most misses."""

    _SHIFT = np.uint64(44)

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._may_hold = np.zeros(1 << (64 - int(self._SHIFT)), bool)
        self._may_hold[hashes >> self._SHIFT] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in ``query_hashes`` and their positions in the index."""
        candidates = np.flatnonzero(
            self._may_hold[(query_hashes >> self._SHIFT).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self._hashes, query_hashes[candidates]),
            len(self._hashes) - 1,
        )
        is_match = self._hashes[positions] == query_hashes[candidates]
        return candidates[is_match], positions[is_match]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one hash per row. The result depends on column order."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for hashes in columns:
        combined += hashes
        combined *= np.uint64(0x9E3779B97F4A7C15)
    return splitmix64(combined)
