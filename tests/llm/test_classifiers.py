"""The low-quality texts and languages generated in these tests are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from gaugehouse.llm.language import LanguageModel
from gaugehouse.llm.nbsvm import fit_hinge, log_count_ratios, score_quality
from gaugehouse.llm.plans import predict_languages, compute_quality_scores
from gaugehouse.llm.training import SampleLimits, collect_sample
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, to_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"
ALPHABETS = {"aa": "aeinorstl", "bb": "aeiuckmpz", "rare": "éèàouvgh"}


def junk(n: int, seed: object) -> str:
    return prose(n, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def language_model(spark) -> LanguageModel:
    languages = ["aa"] * 600 + ["bb"] * 200 + ["rare"] * 10
    docs = [
        (n, prose(5 + n % 40, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    docs += [(None, None, "aa"), (None, "123", "digits"), (None, "no label", None)]
    return LanguageModel.fit(
        make_df(spark, docs, DOCUMENTS_SCHEMA), bound=SampleLimits(max_rows=150)
    )


def test_quality_accuracy_on_held_out_docs(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in sample_rows(sample_dir, "labels")
    }
    scores_df = compute_quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out = [
        row for row in scores_df.collect() if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [r.predicted == label for r in held_out if labels[r.doc_id] == label]
            )
            >= 0.9
        )


def test_coordinate_descent_converges_to_unit_margin():
    feature_sets = [0, 2], [0, 3], [0], [1, 2], [1, 3], [1]
    rows = [
        (np.array(indices), np.full(len(indices), len(indices) ** -0.5, np.float32))
        for indices in feature_sets
    ]
    is_positive = np.arange(6) < 3
    ratios = log_count_ratios(rows, is_positive)
    assert ratios[:5] == pytest.approx([np.log(4), -np.log(4), 0, 0, 0])
    weights, intercept = fit_hinge(rows, is_positive, ratios, cost=100)
    scores = np.array(
        [weights[features] @ values + intercept for features, values in rows]
    )
    assert np.where(is_positive, scores, -scores).min() == pytest.approx(1, abs=0.1)


def test_quality_scoring_handles_edge_cases(spark):
    training_docs = [(n, (junk, prose)[n % 2](30, n)) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] + [
        (0, 0),
        (None, 1),
        (100, None),
        (999, 0),
    ]
    clean_text = prose(30, "new")
    edge_cases = [
        (100, None),
        (101, ""),
        (None, clean_text),
        (102, clean_text),
        (102, clean_text),
    ]
    edge_cases.append((103, prose(1000, "opening") + f" {junk(30, 'rest')}!!" * 10_000))
    docs_df = with_conflicting_columns(
        make_df(spark, training_docs + edge_cases, TEXTS_SCHEMA), "score", "key"
    )
    labels = make_df(spark, labels, LABELS_SCHEMA)
    rows = score_quality(docs_df, labels).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 66 and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[100] == scores[101] and scores[None] == scores[102] > 0.5 > scores[103]
    )
    assert_conflicting_columns_preserved(rows)
    assert set(
        to_sorted_tuples(score_quality(docs_df, labels.limit(0)), "score", "predicted")
    ) == {(0.5, 1)}
    assert set(
        to_sorted_tuples(
            score_quality(docs_df, labels.filter("quality = 0")), "predicted"
        )
    ) == {(0,)}
    assert score_quality(docs_df.limit(0), labels).isEmpty()


def test_language_id_accuracy_on_held_out_docs(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in sample_rows(sample_dir, "documents")
    }
    held_out = predict_languages(spark, sample_dir).filter("held_out").collect()
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
    assert np.mean([row.rejected for row in held_out]) <= 0.02


def test_language_id_handles_edge_cases(spark, language_model):
    mostly_bb = f"{prose(2000, 1)} {prose(200_000, 2, ALPHABETS['bb'])}"
    texts = [
        None,
        "",
        "12 ?! €",
        prose(20, 3, ALPHABETS["rare"]),
        mostly_bb,
        prose(20, 4, "жяюбд"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (3, texts[3])], TEXTS_SCHEMA), "score"
    )
    result_df = language_model.identify(docs_df)
    *predictions, unseen_script_row = to_sorted_tuples(
        result_df, "doc_id", "lang_pred", "rejected"
    )
    assert predictions[:3] == [(n, "und", True) for n in range(3)]
    assert predictions[3:] == [(3, "rare", False), (3, "rare", False), (4, "bb", False)]
    assert unseen_script_row[1] in ALPHABETS and unseen_script_row[2]
    assert language_model.languages == ("aa", "bb", "rare")
    assert_conflicting_columns_preserved(result_df.collect())
    assert language_model.identify(docs_df.limit(0)).isEmpty()


def test_model_trained_on_empty_input_rejects_all_docs(spark):
    model = LanguageModel.fit(make_df(spark, [], DOCUMENTS_SCHEMA))
    assert to_sorted_tuples(
        model.identify(make_df(spark, [(1, "a")], TEXTS_SCHEMA))
    ) == [(1, "a", "und", 0.0, True)]


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    texts = [prose(20, n) for n in range(500)] + [prose(5000)] + [prose(20)] * 300
    examples_df = make_df(
        spark, [(text, 1) for text in texts], "text string, label int"
    )
    limits = SampleLimits(max_rows=50, max_bytes=5000)
    sample = collect_sample(examples_df, limits)["text"].to_pylist()
    assert (
        sample == collect_sample(examples_df.repartition(5), limits)["text"].to_pylist()
    )
    assert set(sample) <= set(texts) and len(set(sample)) == len(sample)
    assert 4500 < sum(map(len, sample)) <= 5000
    assert len(collect_sample(examples_df, SampleLimits(max_rows=50))) == 50
