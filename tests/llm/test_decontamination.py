"""The benchmark items and contaminated documents generated in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from gaugehouse.llm.decontamination import find_contamination, remove_spans
from gaugehouse.llm.plans import measure_benchmark_contamination
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, to_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram, result = defaultdict(set), []
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram[tokens[i : i + window]].add(str(item_id))
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if tokens[i : i + length] in item_ids_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids_by_ngram[tokens[i : i + length]]
        result.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_item_ids))
        )
    return sorted(result)


def test_sample_matches_brute_force_without_shuffle(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in sample_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(ids),
        )
        for *counts, ids in brute_force_contamination(docs, items)
    ]
    result_df = measure_benchmark_contamination(spark, sample_dir).drop("n_spans")
    assert "Exchange" not in get_physical_plan(result_df)
    assert to_sorted_tuples(result_df) == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 300, "max_benchmark_bytes": 200}]
)
def test_dense_matches_are_independent_of_shard_and_benchmark_size_limits(
    spark, limits
):
    rng = random.Random(0)

    def generate_texts(n: int, min_words: int, max_words: int) -> list[tuple]:
        sizes = (rng.randint(min_words, max_words) for _ in range(n))
        return list(enumerate(" ".join(rng.choices("aBcdé", k=size)) for size in sizes))

    docs = generate_texts(200, 0, 40)
    items = generate_texts(30, 2, 8)
    result_df = find_contamination(
        make_df(spark, docs, TEXTS_SCHEMA),
        make_df(spark, items, ITEMS_SCHEMA),
        window=4,
        **limits,
    )
    assert to_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force_contamination(docs, items, 4)


def test_spans_are_merged_and_removed(spark):
    docs_df = make_df(
        spark, [(1, "Ünï: One, TWO three-four! Then «x» one two three.")], TEXTS_SCHEMA
    )
    result_df = find_contamination(
        docs_df, make_df(spark, [(5, "one two three four")], ITEMS_SCHEMA), window=3
    )
    spans, text = result_df.select(
        "spans", remove_spans(col("text"), col("spans"))
    ).first()
    assert [(span.start_word, span.end_word) for span in spans] == [(1, 5), (7, 10)]
    assert text == "Ünï: ! Then «x» ."


def test_handles_edge_cases(spark):
    long_text = prose(300_000) + " x y"
    docs = [
        (None, "x y"),
        (1, None),
        (2, "?!"),
        (3, "x"),
        (4, "y q"),
        (4, "y q"),
        (5, long_text),
    ]
    items_df = make_df(
        spark, [(1, None), (2, ""), (None, "q"), (3, "x y"), (3, "X Y")], ITEMS_SCHEMA
    )
    docs_df = with_conflicting_columns(
        make_df(spark, docs, TEXTS_SCHEMA), "spans", "n_hit"
    )
    result_df = find_contamination(docs_df, items_df)
    assert to_sorted_tuples(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 2, 2, ["3"]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 1, 0, []),
        (4, 2, 1, []),
        (4, 2, 1, []),
        (5, 300_002, 2, ["3"]),
    ]
    assert_conflicting_columns_preserved(result_df.collect())
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    assert set(
        to_sorted_tuples(find_contamination(docs_df, items_df.limit(0)), "n_hit")
    ) == {(0,)}
