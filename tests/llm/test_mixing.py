from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from gaugehouse.llm.mixing import MixtureTargets, fit_mixture, tempered_source_weights
from gaugehouse.llm.nbsvm import NBSVM
from gaugehouse.llm.plans import DOMAIN_WEIGHTS, compute_mixing_rates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string, source string"
DOMAINS = "code", "law", "news"


def generate_domain_text(seed: int, *domains: str) -> str:
    """Generate synthetic text from the vocabularies of the given domains."""
    vocabulary = [word for domain in domains for word in words(40, domain)]
    return " ".join(random.Random(seed).choices(vocabulary, k=10 + seed % 50))


@pytest.fixture(scope="module")
def classifier(spark) -> NBSVM:
    examples = [
        (generate_domain_text(n, domain), domain)
        for domain in DOMAINS
        for n in range(30)
    ]
    return NBSVM.fit(make_df(spark, examples, "text string, label string"), DOMAINS)


@pytest.fixture(scope="module")
def corpus(spark):
    topics = [("news",)] * 6 + [("law",), ("law", "news"), ("code",), ("code", "law")]
    docs = [
        (n, generate_domain_text(n, *topics[n % 10]), "hot" if n % 7 else "small")
        for n in range(3000)
    ]
    return make_df(spark, docs, DOCS_SCHEMA)


def test_toxic_share_exceeds_target_with_few_labels(spark, sample_dir, caplog):
    rates = compute_mixing_rates(spark, sample_dir).toPandas()
    share_before, share_after = (
        np.average(rates.p_toxic, weights=rates.n_tokens * r) for r in (1, rates.rate)
    )
    assert DOMAIN_WEIGHTS["toxic"] < share_after < 0.6 * share_before
    assert "cannot meet all its targets" in caplog.text


def test_larger_sample_meets_domain_targets(spark, sample_dir):
    rates = compute_mixing_rates(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).toPandas()
    token_shares = rates.rate * rates.n_tokens / rates.n_tokens.sum()
    domain_shares = {
        name: (token_shares * rates[f"p_{name}"]).sum() for name in DOMAIN_WEIGHTS
    }
    assert domain_shares == pytest.approx(DOMAIN_WEIGHTS, rel=0.002)
    assert (
        rates.rate.between(0, 4).all() and (abs(rates.n_copies - rates.rate) < 1).all()
    )


def test_domain_and_source_targets_are_met_together(corpus, classifier):
    targets = MixtureTargets(
        {"code": 4, "law": 5, "news": 1}, {"hot": 2, "small": 1}, size=0.6
    )
    mixture = fit_mixture(corpus, classifier, targets)
    docs = mixture.docs.toPandas()
    token_shares = (docs.rate * docs.n_tokens / (0.6 * docs.n_tokens.sum())).to_numpy()
    assert token_shares @ np.stack(docs.posterior) == pytest.approx(
        [0.4, 0.5, 0.1], rel=0.002
    )
    assert token_shares @ (docs.source == "small") == pytest.approx(1 / 3, rel=0.002)
    assert docs.rate.min() == 0 and docs.rate.max() <= 4
    sampled_docs = mixture.draw().toPandas()
    assert not sampled_docs.duplicated(["doc_id", "copy"]).any()
    assert sampled_docs.n_tokens.sum() == pytest.approx(
        0.6 * docs.n_tokens.sum(), rel=0.05
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_meets_per_source_targets_with_hundreds_of_sources(
    request, session, classifier
):
    sources = [None, *(f"site {n}" for n in range(299))]
    source_domains = [
        (source, domain)
        for i, source in enumerate(sources)
        for domain in DOMAINS * (2 + i % 5)
    ]
    docs = [
        (n, generate_domain_text(n, domain), source)
        for n, (source, domain) in enumerate(source_domains)
    ]
    docs = make_df(request.getfixturevalue(session), docs, DOCS_SCHEMA)
    targets = MixtureTargets(
        {"code": 3, "law": 4, "news": 3}, tempered_source_weights(docs)
    )
    rates = (
        fit_mixture(docs, classifier, targets).docs.toPandas().fillna({"source": ""})
    )
    token_shares = rates.rate * rates.n_tokens / rates.n_tokens.sum()
    weights = rates.text.str.len().groupby(rates.source).sum().to_numpy() ** 0.5
    assert len(rates) == len(source_domains) and len(weights) == 300
    source_shares = token_shares.groupby(rates.source).sum().to_numpy()
    assert source_shares == pytest.approx(weights / weights.sum(), rel=0.002)
    assert token_shares.to_numpy() @ np.stack(rates.posterior) == pytest.approx(
        [0.3, 0.4, 0.3], rel=0.002
    )


def test_keeps_all_docs_when_corpus_already_meets_targets(corpus, classifier):
    docs = fit_mixture(
        corpus, classifier, MixtureTargets({"law": 1}), max_iterations=0
    ).docs.toPandas()
    domain_weights = dict(
        zip(DOMAINS, docs.n_tokens.to_numpy() @ np.stack(docs.posterior))
    )
    source_weights = docs.groupby("source").n_tokens.sum().to_dict()
    targets = MixtureTargets(domain_weights, source_weights, size=None, max_rate=1)
    assert fit_mixture(corpus, classifier, targets).draw().count() == len(docs)


def test_mixture_size_is_capped_by_first_exhausted_source_ignoring_tiny_sources(
    spark, corpus, classifier
):
    def compute_sampling_stats(docs_df):
        domain_weights = {"code": 15, "law": 20, "news": 65}
        source_weights = tempered_source_weights(docs_df)
        rates = fit_mixture(
            docs_df, classifier, MixtureTargets(domain_weights, source_weights, None, 1)
        ).docs.toPandas()
        rates = rates.assign(
            drawn=rates.rate * rates.n_tokens, n_bytes=rates.text.str.len()
        )
        totals = rates.groupby("source")[["drawn", "n_tokens", "n_bytes"]].sum()
        return totals.drawn / totals.n_tokens, totals.drawn / totals.n_bytes**0.5

    skewed_df = corpus.selectExpr(
        "doc_id", "text", "if(doc_id % 3 = 0, 'small', 'hot') AS source"
    )
    sampled_fractions, tokens_per_weight = compute_sampling_stats(skewed_df)
    assert sampled_fractions["small"] == pytest.approx(1, rel=0.01)
    assert tokens_per_weight["hot"] == pytest.approx(
        tokens_per_weight["small"], rel=0.01
    )
    sampled_fractions, _ = compute_sampling_stats(
        skewed_df.union(
            make_df(spark, [(-1, generate_domain_text(1, "law"), "tiny")], DOCS_SCHEMA)
        )
    )
    assert sampled_fractions["tiny"] == 1 and sampled_fractions.min() > 0.7


def test_infeasible_target_is_approximated_and_reported(corpus, classifier):
    mixture = fit_mixture(
        corpus, classifier, MixtureTargets({"code": 1}, max_rate=1), max_iterations=8
    )
    rates = {row.doc_id: row.rate for row in mixture.docs.collect()}
    assert np.mean([rates[n] for n in range(8, 3000, 10)]) > 0.99
    assert np.mean([rates[n] for n in range(0, 3000, 10)]) < 0.2
    assert mixture.expected[0] < mixture.wanted[0] / 3


def test_handles_edge_cases(spark, classifier):
    law_text = generate_domain_text(1, "law")
    docs = [
        (1, None, "a"),
        (2, "", "a"),
        (3, law_text, None),
        (3, law_text, None),
        (None, law_text, "b"),
    ]
    docs = make_df(spark, [*docs, (4, " ".join([law_text] * 20_000), "a")], DOCS_SCHEMA)
    docs = with_conflicting_columns(docs, "rate", "posterior", "n_tokens")
    weights_df = tempered_source_weights(docs)
    n_bytes = {
        "a": 20_000 * (len(law_text) + 1) - 1,
        "b": len(law_text),
        None: 2 * len(law_text),
    }
    assert dict(weights_df.collect()) == pytest.approx(
        {s: n**0.5 for s, n in n_bytes.items()}, 1e-12
    )
    targets = MixtureTargets({"law": 1}, weights_df)
    rows = fit_mixture(docs, classifier, targets, max_iterations=3).docs.collect()
    actual = {(row.doc_id, row.n_tokens, row.rate > 0) for row in rows}
    expected_sampled = {(3, 11, True), (None, 11, True), (4, 220_000, True)}
    assert actual == {(1, 0, False), (2, 0, False), *expected_sampled}
    assert (
        len(rows) == 6 and len({row.n_copies for row in rows if row.doc_id == 3}) == 1
    )
    assert_conflicting_columns_preserved(rows)
    assert fit_mixture(docs.limit(0), classifier, targets).draw().isEmpty()
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(docs, classifier, MixtureTargets({"unknown": 1}))
