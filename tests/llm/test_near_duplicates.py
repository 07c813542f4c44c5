from __future__ import annotations

import random
from itertools import combinations

from gaugehouse.llm import near_duplicates
from gaugehouse.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gaugehouse.llm.plans import find_near_duplicate_components
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    prose,
    sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, to_sorted_tuples

LONG_TEXT = prose(200_000)
EDGE_CASE_DOCS = [
    (None, "a b"),
    (1, None),
    (2, None),
    (3, " \n"),
    (4, "A\tb"),
    (4, "A\tb"),
    (5, "a b"),
    (6, "a b c"),
    (7, LONG_TEXT),
    (8, LONG_TEXT + " more"),
    (9, LONG_TEXT[: len(LONG_TEXT) // 2]),
]


def brute_force_near_duplicates(
    docs: list[tuple[int, str]], shingle_size: int
) -> list[tuple]:
    def to_shingle_set(text: str) -> set:
        tokens = text.encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }

    shingle_sets = {doc_id: to_shingle_set(text) for doc_id, text in sorted(docs)}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if component_ids[id_a] != component_ids[id_b] and 9 * len(a & b) >= 4 * (
            len(a) + len(b)
        ):
            min_id, max_id = sorted([component_ids[id_a], component_ids[id_b]])
            component_ids = {
                doc_id: min_id if component == max_id else component
                for doc_id, component in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in component_ids.items()
    ]


def apply_random_edits(
    tokens: list[str], n_edits: int, rng: random.Random, vocab_size: int
) -> str:
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = str(rng.randrange(vocab_size))
    return " ".join(edited)


def test_sample_matches_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in sample_rows(sample_dir, "documents")
    ]
    assert to_sorted_tuples(
        find_near_duplicate_components(spark, sample_dir)
    ) == brute_force_near_duplicates(docs, 4)


def test_large_clusters_chains_and_threshold_cases_match_brute_force(strained_spark):
    rng = random.Random(0)
    chain_words = words(500, "chain")
    boundary_words = words(104, "edge")
    # Cover near-duplicates around the threshold, texts sharing only a passage, and a chain of sliding windows.
    texts = [
        apply_random_edits(words(120), rng.randint(1, 5), rng, 2) for _ in range(400)
    ]
    texts += [
        apply_random_edits(words(80, 1), rng.randint(0, 3), rng, 10**6)
        for _ in range(300)
    ]
    texts += [
        f"{prose(60, 'passage')} {prose(rng.randint(5, 40), n)}" for n in range(2, 200)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 8)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    docs = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    result_df = find_near_duplicate_groups(
        make_df(strained_spark, docs, TEXTS_SCHEMA),
        LSHForestConfig(tile_shingles=30_000),
    )
    assert to_sorted_tuples(result_df) == brute_force_near_duplicates(docs, 5)


def test_skips_tile_comparison_when_duplicates_match_only_the_original(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(near_duplicates, "_links_in_tile", fail_if_called)
    rng = random.Random(0)
    texts = [
        *(apply_random_edits(words(200), 4, rng, 10**9) for _ in range(5000)),
        prose(200),
    ]
    result_df = find_near_duplicate_groups(
        make_df(spark, enumerate(texts), TEXTS_SCHEMA)
    )
    assert set(to_sorted_tuples(result_df, "component_id")) == {(0,)}


def test_handles_edge_cases(spark):
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_DOCS, TEXTS_SCHEMA), "n_shingles"
        )
    )
    assert to_sorted_tuples(result_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        *((n, n, True) for n in (1, 2, 3, 4, 4)),
        (5, 4, False),
        (6, 6, True),
        (7, 7, True),
        (8, 7, False),
        (9, 9, True),
    ]
    shingle_counts = dict(to_sorted_tuples(result_df, "doc_id", "n_shingles"))
    assert [shingle_counts[n] for n in (1, 3, 4, 7)] == [0, 0, 1, 199_996]


def test_keeps_one_row_per_group(strained_spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_df(strained_spark, EDGE_CASE_DOCS[:8], TEXTS_SCHEMA)
        )
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [
        (n,) for n in (None, 1, 2, 3, 4, 6)
    ]
    assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [], TEXTS_SCHEMA)).isEmpty()
