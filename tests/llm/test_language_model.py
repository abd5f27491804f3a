"""Tests that the GRU model is normalised, has exact gradients and beats a unigram baseline."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from casecast.llm.kernels import gru
from casecast.llm.language_model import TrainingConfig, score_likelihood
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    prose,
    tokenize,
)

TINY_GRU = gru.Gru(hidden=3, classes=2, members=3)
WEIGHTS = np.random.default_rng(0).normal(size=len(TINY_GRU.initial(np.ones(6), 0)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    inputs = rng.integers(7, size=(5, 4))
    targets = rng.integers(6, size=(5, 4))
    state = rng.normal(size=(3, 4))

    def loss(weights):
        return TINY_GRU.gradient(weights, inputs, targets, state)[0]

    steps = 1e-6 * np.eye(len(WEIGHTS))
    numerical_grad = [
        (loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 2e-6 for step in steps
    ]
    assert TINY_GRU.gradient(WEIGHTS, inputs, targets, state)[1] == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_fixed_length_sequence_probabilities_sum_to_one():
    symbols = np.ravel(list(product(range(6), repeat=3)))
    log_probs = TINY_GRU.log_likelihoods(
        WEIGHTS, symbols, np.arange(0, len(symbols) + 1, 3)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_hidden_state_carries_across_windows(monkeypatch):
    symbols = np.random.default_rng(2).integers(6, size=90)
    offsets = np.array([0, 1, 60, 90])
    expected = TINY_GRU.log_likelihoods(WEIGHTS, symbols, offsets)
    monkeypatch.setattr(gru, "_SYMBOLS_PER_WINDOW", 4)
    assert TINY_GRU.log_likelihoods(WEIGHTS, symbols, offsets) == pytest.approx(
        expected
    )


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_held_out_texts(spark):
    phrases = [prose(seed, 6) for seed in range(8)]
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 12, phrases) for seed in range(200))]
    config = TrainingConfig(rounds=5, lanes=4, shard_bytes=20_000)
    rows = collect_sorted(
        score_likelihood(
            make_documents_df(spark, texts), col("doc_id") % 4 == 0, config
        )
    )
    tokens_by_doc = [[*tokenize(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokens_by_doc)
        if doc_id % 4
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, tokens in zip(rows, tokens_by_doc, strict=True):
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            counts.total(),
        )
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(unigram_score)
    held_out = [row for row in rows if row.held_out]
    assert (
        0
        > sum(row.score for row in held_out)
        > 0.6 * sum(row.base_score for row in held_out)
    )
