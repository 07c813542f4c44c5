from __future__ import annotations

import random

from gaugehouse.llm.line_windows import remove_repeated_lines
from gaugehouse.llm.plans import deduplicate_lines
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples


def brute_force_line_windows(docs: list[tuple[int, str]]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, cleaned_text, len(removed_indices)))
    return result


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    docs = [
        (2, "x\na\nb\n\n c\r\nd\ny\na\nb\nc"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
    ]
    cleaned_df = remove_repeated_lines(make_df(spark, docs, TEXTS_SCHEMA))
    assert sorted(cleaned_df.collect()) == [
        (1, "a\nb\nc\nd", [], 0),
        (2, "x\ny", [(1, 6), (7, 10)], 8),
        (3, "a\nb\nz\nc\nd", [], 0),
    ]
    assert_no_python_udfs(cleaned_df)


def test_sample_matches_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in sample_rows(sample_dir, "documents")
    ]
    cleaned_df = deduplicate_lines(spark, sample_dir)
    assert to_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_windows(docs)


def test_skewed_windows_and_long_text_match_brute_force(strained_spark):
    rng = random.Random(0)
    docs = [
        (n, "\n".join(rng.choices(["a"] * 9 + ["b", "c", ""], k=20)))
        for n in range(300)
    ]
    docs.append((300, "\n".join(str(rng.randrange(60)) for _ in range(100_000))))
    cleaned_df = remove_repeated_lines(make_df(strained_spark, docs, TEXTS_SCHEMA))
    assert to_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_windows(docs)


def test_handles_edge_cases(spark):
    repeated_text = "a\nb\nc"
    docs = [
        (None, repeated_text),
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, repeated_text),
        (4, repeated_text),
        (5, repeated_text),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, docs, TEXTS_SCHEMA), "spans", "N_Removed_Lines"
    )
    cleaned_df = remove_repeated_lines(docs_df)
    assert to_sorted_tuples(cleaned_df, "doc_id", "text", "n_removed_lines") == [
        (None, "", 3),
        (1, None, 0),
        (2, "", 0),
        (3, "\n\n\n\n", 0),
        (4, repeated_text, 0),
        (4, repeated_text, 0),
        (5, "", 3),
    ]
    assert_conflicting_columns_preserved(cleaned_df.collect())
    assert remove_repeated_lines(docs_df.limit(0)).isEmpty()


def test_breaks_ties_between_texts_with_same_doc_id(spark):
    cleaned_df = remove_repeated_lines(
        make_df(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")], TEXTS_SCHEMA)
    )
    assert to_sorted_tuples(cleaned_df, "n_removed_lines") == [(0,), (3,)]
