"""A suffix array and an FM-index over the word IDs of a single size-limited shard.

Based on Manber and Myers, "Suffix Arrays" (1993), Ferragina and Manzini, "Opportunistic Data
Structures with Applications" (2000), and Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
All methods are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

from gaugehouse.llm.arrays import run_start_mask, sizes_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be non-negative.

    Uses prefix doubling, sorting only the suffixes that are still tied on each pass.
    """
    n = len(symbols)
    n_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // n_bits
    padded = np.concatenate([symbols + 1, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys = keys << n_bits | padded[shift : shift + n]
    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int64)
    slots = suffixes = np.arange(n)
    while len(slots):
        sort_idx = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes.take(sort_idx)
        is_first = run_start_mask(keys.take(sort_idx))
        rank[suffixes] = np.maximum.accumulate(slots * is_first) + 1
        is_tied = ~(is_first & np.append(is_first[1:], True))
        slots = slots.compress(is_tied)
        suffixes = suffixes.compress(is_tied)
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + prefix_length, n)]
        prefix_length *= 2
    return suffix_array


class _RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_clear = len(bits) - self._before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return word & mask > 0, self._before[positions >> 6] + np.bitwise_count(
            word & (mask - 1)
        )


class _WaveletTree:
    """A wavelet tree stored level by level, lowest bit first, so its leaves are in symbol order."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) > 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal symbols before each position (the LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_set, n_set = bits.read(positions)
            if symbols is not None:
                is_set = symbols & (1 << level) > 0
            positions = np.where(is_set, bits.n_clear + n_set, positions - n_set)
        return positions


class FMIndex:
    """A phrase search index over positive symbols that does not store the raw sequence."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_every == 0
        self._n_rows = len(terminated)
        self._preceding = _WaveletTree(terminated.take(suffix_array - 1))
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find each phrase's half-open range of suffix array rows using backward search.

        A phrase is ``symbols[end - length:end]``. Each of its symbols must occur in the indexed
        sequence.
        """
        rows = np.repeat([[0], [self._n_rows]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (rows[0, active] < rows[1, active])
            ]
            rows[:, active] = self._preceding.rank(
                rows[:, active], symbols[ends[active] - step]
            )
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled, sample_idx = self._is_sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.rank(rows[~is_sampled])
            n_steps += 1
        return positions
