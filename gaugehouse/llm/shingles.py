"""Word shingle sets, MinHash sketches and exact intersection counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gaugehouse.llm import arrays
from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.texts import NON_WHITESPACE, TokenizedTexts

# Number of levels below the root of each LSH tree. Each level uses one byte of a MinHash value.
TAIL_DEPTH = 8
# Shingles that occur in more than 1/N of the sets on both sides are counted by matrix product.
_COMMON_SHINGLE_THRESHOLD = 16


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes."""
    shingles = arrays.hash_ngrams(
        TokenizedTexts.of(texts, NON_WHITESPACE).hashes(), shingle_words
    )
    for hashes in shingles.lists():
        hashes.sort()
    is_first = arrays.run_start_mask(shingles.values)
    is_first[shingles.offsets[:-1][shingles.sizes > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return RaggedArray(
        shingles.values.take(unique_idx), np.searchsorted(unique_idx, shingles.offsets)
    )


def compute_minhash_sketch(
    sets: RaggedArray, n_trees: int, root_depth: int
) -> pa.StructArray:
    """Compute each set's size, 128-bit fingerprint and label in every tree of the LSH forest.

    Each tree reads the MinHash signature from its own offset, wrapping around at the end. The
    first ``root_depth`` values form the label's root, and the next `TAIL_DEPTH` form its tail.
    """
    is_nonempty = sets.sizes > 0
    starts = sets.offsets[:-1][is_nonempty]
    signatures = np.zeros((n_trees * root_depth, len(is_nonempty)), np.uint64)
    hashes32 = sets.values.astype(np.uint32)
    multipliers = (
        arrays.splitmix64(np.arange(len(signatures), dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for signature, multiplier in zip(signatures, multipliers):
        signature[is_nonempty] = np.minimum.reduceat(hashes32 * multiplier, starts)
    signatures = arrays.splitmix64(
        signatures.T << 32 | np.arange(len(signatures), dtype=np.uint64)
    )
    levels = np.arange(n_trees)[:, None] * root_depth + np.arange(
        root_depth + TAIL_DEPTH
    )
    roots = arrays.combine(
        signatures[:, levels[:, depth]] for depth in range(root_depth)
    )
    tails = signatures.astype(np.uint8).take(
        levels[:, root_depth:], axis=1, mode="wrap"
    )

    fingerprints = np.zeros((2, len(is_nonempty)), np.uint64)
    for half, values in zip(
        fingerprints, (sets.values, arrays.splitmix64(sets.values))
    ):
        half[is_nonempty] = np.add.reduceat(values, starts)
    return arrays.to_arrow_struct(
        n_shingles=sets.sizes,
        high=fingerprints[0].view(np.int64),
        low=fingerprints[1].view(np.int64),
        roots=arrays.matrix_to_arrow(roots.astype(np.int64)),
        tails=arrays.matrix_to_arrow(tails.view(">i8")[..., 0].astype(np.int64)),
    )


def count_paired_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each left set with the right set at the same index."""
    pairs = zip(left.lists(), right.lists())
    return np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs], np.int64
    )


def compute_overlap_matrix(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection sizes for all pairs of left and right sets."""
    vocabulary, shingle_ids = np.unique(
        np.append(left.values, right.values), return_inverse=True
    )
    left = RaggedArray(shingle_ids[: len(left.values)], left.offsets)
    right = RaggedArray(shingle_ids[len(left.values) :], right.offsets)
    n_left, n_right = (
        np.bincount(s.values, minlength=len(vocabulary)) for s in (left, right)
    )
    is_common = (n_left * _COMMON_SHINGLE_THRESHOLD > len(left.sizes)) & (
        n_right * _COMMON_SHINGLE_THRESHOLD > len(right.sizes)
    )
    column_idx = np.cumsum(is_common) * is_common

    def build_incidence_matrix(sets: RaggedArray) -> np.ndarray:
        matrix = np.zeros((len(sets.sizes), is_common.sum() + 1))
        matrix[sets.owners(), column_idx[sets.values]] = 1
        return matrix[:, 1:]

    overlaps = (build_incidence_matrix(left) @ build_incidence_matrix(right).T).astype(
        np.int64
    )
    postings = right.owners()[np.argsort(right.values)]
    offsets = arrays.sizes_to_offsets(n_right)
    n_rare_postings = n_right * ~is_common
    for row, shingles in zip(overlaps, left.lists()):
        matches = postings[
            arrays.concat_ranges(offsets[shingles], n_rare_postings[shingles])
        ]
        row += np.bincount(matches, minlength=len(row))
    return overlaps
