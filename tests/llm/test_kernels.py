"""The array code that runs inside tasks, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm.shingles import (
    compute_overlap_matrix,
    build_shingle_sets,
    compute_minhash_sketch,
)
from gaugehouse.llm.suffixes import FMIndex, build_suffix_array
from gaugehouse.llm.texts import NON_WHITESPACE, TokenizedTexts, iter_batches
from tests.llm.support import words

SYMBOLS_STRATEGY = st.lists(st.integers(1, 3), max_size=200)
TEXTS_STRATEGY = st.lists(st.none() | st.text("aAb\x00é \n", max_size=40), max_size=40)


@settings(deadline=None)
@given(SYMBOLS_STRATEGY, st.sampled_from([1, 2**29]))
def test_suffixes_are_sorted(symbols, factor):
    expected = sorted(range(len(symbols)), key=lambda at: symbols[at:])
    assert build_suffix_array(np.array(symbols, np.int64) * factor).tolist() == expected


@settings(deadline=None)
@given(SYMBOLS_STRATEGY, st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_the_index_locates_every_occurrence(symbols, phrase):
    symbols = [*symbols, 1, 2, 3]
    index = FMIndex(np.array(symbols))
    size = np.array([len(phrase)])
    [first], [end] = index.search(np.array(phrase), size, size)
    expected = [
        at for at in range(len(symbols)) if symbols[at : at + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, end))) == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    found = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:], NON_WHITESPACE
    )
    expected = [(text or "").encode().lower().split() for text in texts]
    spellings = found.spellings().to_pylist()
    hashes = found.hashes()
    assert spellings == [word for text in expected for word in text]
    assert hashes.sizes.tolist() == [len(text) for text in expected]
    assert (
        len(set(spellings))
        == len(set(hashes.values))
        == len(set(zip(spellings, hashes.values)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY)
def test_overlaps_are_those_of_the_sets(left, right):
    def as_set(text: str | None) -> set:
        parts = re.findall(r"[^ \n]+", (text or "").lower())
        return {
            tuple(parts[at : at + 2]) for at in range(max(len(parts) - 1, bool(parts)))
        }

    sides = (
        build_shingle_sets(pa.array(side, pa.string()), 2) for side in (left, right)
    )
    found = compute_overlap_matrix(*sides)
    assert found.tolist() == [[len(as_set(a) & as_set(b)) for b in right] for a in left]


def test_sets_share_roots_as_often_as_theory_says():
    pools = [
        [f"{n}{word}{at}" for at, word in enumerate(words(100, n))] for n in range(500)
    ]
    texts = pa.array(
        [" ".join(part) for pool in pools for part in (pool[:90], pool[10:])]
    )
    roots = np.array(
        compute_minhash_sketch(build_shingle_sets(texts, 1), 32, 4)
        .field("roots")
        .to_pylist()
    )
    n_shared = (roots[::2] == roots[1::2]).sum(axis=1)
    chance = 0.8**4
    assert abs(n_shared.mean() - 32 * chance) < 0.5
    assert abs(n_shared.var() - 32 * chance * (1 - chance)) < 1.5


def test_slices_hold_whole_texts():
    texts = pa.array(["abc", None, "de", "a long one", "f"])
    parts = [part.to_pylist() for [part] in iter_batches(texts, max_bytes=4)]
    assert parts == [["abc", None, "de"], ["a long one"], ["f"]]
