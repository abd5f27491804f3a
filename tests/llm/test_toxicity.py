"""Tests that CRF marginals are exact and toxic span tagging generalises to unseen documents."""

from itertools import product

import numpy as np
import pytest

from casecast.llm.kernels.crf import forward_backward
from casecast.llm.toxicity import (
    fit_tagger,
    sample_labelled_examples,
    label_toxic_words,
    tag_toxicity,
)
from casecast.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df, collect_sorted, prose

# Synthetic placeholders for toxic phrases.
INSULTS = ("zwyxx quazzle", "Vexwyk", "jyxqz wuzzock")


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-1, 2, 9)
    is_continuation = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tag_sequences = np.array(list(product((0, 1), repeat=9)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * is_continuation
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    posterior = forward_backward(scores, is_continuation, coupling)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.pairs == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_terms.sum() == pytest.approx(np.log(weights.sum()))


def test_predicts_labels_and_span_offsets_for_held_out_documents(spark):
    insults = [INSULTS[n % 3] if n % 5 == 0 else "" for n in range(500)]
    texts = [
        f"é😀 {prose(n, 20)} {insult} {prose(n + 999, 20)}"
        for n, insult in enumerate(insults)
    ]
    train_labels = [(n, int(bool(insults[n]))) for n in range(400)]
    docs_df = make_documents_df(spark, texts)
    labels_df = create_literal_df(spark, train_labels, "doc_id long, toxic int")
    tagger = fit_tagger(label_toxic_words(sample_labelled_examples(docs_df, labels_df)))
    for row in collect_sorted(tag_toxicity(docs_df, tagger))[400:]:
        assert (row.score >= 0.5) == bool(insults[row.doc_id])
        spans = [texts[row.doc_id][span.start : span.end] for span in row.spans]
        assert "".join(spans) == insults[row.doc_id]
