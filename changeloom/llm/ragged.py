"""Ragged arrays backed by a flat NumPy array, for vectorized processing of batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``range(starts[i], starts[i] + sizes[i])``."""
        row_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        return cls.of_sizes(
            np.arange(sizes.sum()) + np.repeat(starts - row_offsets, sizes), sizes
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy byte view of a string or binary array that contains no nulls."""
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        value_indices = RaggedArray.ranges(
            starts, self.offsets[row_indices + 1] - starts
        )
        return RaggedArray(self.values[value_indices.values], value_indices.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each row deduplicated and sorted in ascending order."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_array.rows():
            row.sort()
        is_first = run_starts(sorted_array.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_array.where(is_first)

    def to_arrow(self, arrow_type: pa.DataType) -> pa.Array:
        """Convert each row's bytes to one value of ``arrow_type`` (large string or large binary)."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(arrow_type, len(self), [None, *buffers])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return ranks


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets; ``right`` must not be empty."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constants(count: int) -> np.ndarray:
    """Generate odd pseudorandom 64-bit constants that are deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
