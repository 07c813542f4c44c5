"""NumPy helpers for the lists and hashes that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Lists of unequal length: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        """Each list as a view of the values."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sums(self) -> np.ndarray:
        """The total of each list; 0 for an empty one."""
        totals = np.zeros(len(self.offsets) - 1)
        is_filled = self.sizes > 0
        totals[is_filled] = np.add.reduceat(self.values, self.offsets[:-1][is_filled])
        return totals


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + size)`` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting is far quicker here than ``np.unique``'s hashing."""
    values = np.sort(values)
    return values.compress(run_start_mask(values))


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether each position below ``length`` lies in any of the half-open intervals."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(steps[:length]) > 0


def runs(is_set: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of set positions that stay within one list."""
    is_joined = np.zeros(len(is_set) + 1, bool)
    is_joined[1:-1] = is_set[1:] & is_set[:-1]
    is_joined[offsets] = False
    return (
        np.flatnonzero(is_set & ~is_joined[:-1]),
        np.flatnonzero(is_set & ~is_joined[1:]) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = values + _SPLITMIX_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def combine(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per position from several arrays of hashes, whose order matters."""
    first, *others = hashes
    for other in others:
        first = first * _SPLITMIX_GAMMA + other
    return splitmix64(first)


def hash_ngrams(hashes: RaggedArray, n: int) -> RaggedArray:
    """Hashes of all ``n`` consecutive values of each list. A shorter, filled list gives one."""
    sizes = hashes.sizes
    starts = sizes_to_offsets(sizes + n - 1)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = hashes.values
    grams = combine(padded[shift : shift + starts[-1]] for shift in range(n))
    counts = np.maximum(sizes - n + 1, sizes > 0)
    return RaggedArray(
        grams.take(concat_ranges(starts[:-1], counts)), sizes_to_offsets(counts)
    )


def to_arrow_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The Arrow array of the lists that ``offsets`` cuts out of ``values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """The Arrow array of a matrix's rows."""
    return to_arrow_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_arrow_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """The Arrow array of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix_of(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The values of Arrow lists as a matrix with ``width`` columns."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(-1, width)
