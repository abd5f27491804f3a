"""Tests that fitted sampling rates give each domain its target share of tokens."""

import numpy as np
import pytest

from casecast.llm.mixing import (
    fit_domain_classifier,
    fit_mixture,
    plan_mixture,
    sample_mixture,
)
from tests.llm.corpus import make_documents_df, collect_sorted, prose, make_vocabulary

FOREIGN_WORDS = make_vocabulary("jkqvwxyz")
TEXTS = [
    *(prose(n, 30 + n % 40) for n in range(240)),
    *(prose(n, 50, FOREIGN_WORDS) for n in range(60)),
    *(f"{prose(n, 25)} {prose(n, 25, FOREIGN_WORDS)}" for n in range(30)),
]
LANGS = ["en"] * 240 + ["de"] * 60 + [None] * 30


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, TEXTS, LANGS)


@pytest.fixture(scope="module")
def classifier(corpus):
    labelled_df = corpus.filter("doc_id % 2 = 0").selectExpr("text", "lang AS domain")
    return fit_domain_classifier(labelled_df, ["en", "de", "absent"])


def test_expected_token_counts_match_targets(corpus, classifier):
    mixture = fit_mixture(corpus, classifier, {"en": 1, "de": 1, "absent": 1})
    plan = collect_sorted(plan_mixture(corpus, mixture))
    assert [row.domain for row in plan[:300]] == LANGS[:300]
    assert all(0.02 < row.posteriors["en"] < 0.98 for row in plan[300:])
    target_tokens = sum(row.n_tokens for row in plan) / 2
    for domain in ("en", "de"):
        token_counts = np.array([row.n_tokens * row.posteriors[domain] for row in plan])
        assert token_counts @ [row.rate for row in plan] == pytest.approx(
            target_tokens, rel=0.003
        )
        assert token_counts @ [row.copies for row in plan] == pytest.approx(
            target_tokens, rel=0.15
        )
    sampled = sorted(
        (row.doc_id, row["copy"]) for row in sample_mixture(corpus, mixture).collect()
    )
    assert sampled == [(row.doc_id, copy) for row in plan for copy in range(row.copies)]


def test_infeasible_target_is_logged_and_rates_stay_in_bounds(
    corpus, classifier, caplog
):
    mixture = fit_mixture(corpus, classifier, {"de": 1}, max_rate=2, max_steps=8)
    rates = [row.rate for row in plan_mixture(corpus, mixture).collect()]
    assert (min(rates), max(rates)) == (0, 2)
    assert mixture.expected["de"] < mixture.wanted["de"]
    assert "instead of" in caplog.text
