"""The duplicate, contaminated and edge-case documents injected in these tests are synthetic."""

from __future__ import annotations

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from gaugehouse.llm.frames import read_table
from gaugehouse.scratch import stored
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import brute_force_contamination as contamination
from tests.llm.test_near_duplicates import brute_force_near_duplicates as components
from tests.support import make_df


def test_each_stage_output_is_consistent_with_its_input(spark, sample_dir, folder):
    sample = [tuple(row.values()) for row in sample_rows(sample_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in sample_rows(sample_dir, "benchmark")
    ]
    english_words = " ".join(
        text for _, text, lang, *_ in sample if lang == "en"
    ).split()[::-1]
    duplicate_text = " ".join(english_words[:400])
    filler_text = " ".join(english_words[400:800])
    injected_docs = [
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        (-3, "123 ...", "en", "a", 7),
        (-4, f"{duplicate_text} the end", "en", "a", 1),
        *[(-5, duplicate_text, None, None, None)] * 2,
        (-6, f"{filler_text} {items[0][1].upper()} {items[1][1]}", "en", "a", 1),
        (None, " ".join(english_words), "en", None, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, sample + injected_docs, DOCUMENTS_SCHEMA), "rate", "score"
    )
    columns, rows_by_stage = docs_df.columns, {}
    for name, stage in PIPELINE_STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, sample_dir), folder / name)
        rows_by_stage[name] = docs_df.collect()
        assert_conflicting_columns_preserved(rows_by_stage[name])

    def get_docs(stage_name: str) -> list[tuple]:
        return sorted(
            (row.doc_id, row.text)
            for row in rows_by_stage[stage_name]
            if row.doc_id is not None
        )

    def get_doc_ids(stage_name: str) -> list[int]:
        return [doc_id for doc_id, _ in get_docs(stage_name)]

    assert get_doc_ids("language_id")[:5] == [-6, -5, -5, -4, 0]
    assert len(get_doc_ids("language_id")) >= 0.99 * len(sample)
    assert get_doc_ids("near_dedup") == [
        row[0] for row in components(get_docs("language_id"), 5) if row[3]
    ]
    clean_ids = [
        row[0] for row in contamination(get_docs("near_dedup"), items) if not row[2]
    ]
    assert get_doc_ids("decontamination") == clean_ids and clean_ids[0] == -5
    assert len(rows_by_stage["decontamination"]) == len(clean_ids) + 1
    n_tokens_before, n_tokens_after = (
        sum(len(text.split()) for _, text in get_docs(name))
        for name in ("decontamination", "mixing")
    )
    assert 0.6 * n_tokens_before < n_tokens_after < n_tokens_before
    assert set(get_docs("mixing")) < set(get_docs("decontamination"))
    assert get_docs("sharding") == get_docs("mixing") and docs_df.columns[-2:] == [
        "shard",
        "slot",
    ]


@pytest.mark.parametrize("n_docs", [0, 1])
def test_handles_empty_or_single_document_corpus(spark, sample_dir, folder, n_docs):
    for table, n_rows in {"documents": n_docs, "benchmark": 0, "labels": 0}.items():
        df = read_table(spark, sample_dir, table).limit(n_rows)
        df.write.parquet(str(folder / f"{table}.parquet"))
    assert run(spark, str(folder)).count() <= n_docs
