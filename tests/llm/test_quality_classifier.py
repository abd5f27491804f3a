"""Tests that co-training learns a quality classifier from a small labelled set."""

import logging

from casecast.llm.quality_classifier import CoTrainingConfig, classify_quality
from casecast.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df, collect_sorted, prose

# Synthetic spam vocabulary.
SPAM_WORDS = ["BUY", "$$$", "click", "now!!!", "#1", "free"]
QUALITY_LABELS = [doc_id % 3 != 0 for doc_id in range(600)]
TEXTS = [
    prose(n, 60 + n % 50) if is_good else prose(n, 70, SPAM_WORDS)
    for n, is_good in enumerate(QUALITY_LABELS)
]


def labels(spark, count):
    return create_literal_df(
        spark, enumerate(map(int, QUALITY_LABELS[:count])), "doc_id long, quality int"
    )


def test_both_views_produce_pseudo_labels_and_classify_unlabelled_documents(
    spark, caplog
):
    with caplog.at_level(logging.INFO, "casecast.llm.quality_classifier"):
        scored_df = classify_quality(
            make_documents_df(spark, TEXTS),
            labels(spark, 200),
            CoTrainingConfig(rounds=2),
        )
    pseudo_label_counts = [
        record.args for record in caplog.records if "pseudo-labels" in record.msg
    ]
    assert {view for view, count in pseudo_label_counts if count} == {
        "content",
        "metadata",
    }
    held_out = collect_sorted(scored_df)[200:]
    for column in ("score", "content_score", "metadata_score"):
        assert (
            sum((row[column] >= 0.5) == QUALITY_LABELS[row.doc_id] for row in held_out)
            >= 0.97 * 400
        )


def test_scores_are_neutral_without_labels(spark):
    scored_df = classify_quality(make_documents_df(spark, TEXTS[:5]), labels(spark, 0))
    assert {row.score for row in scored_df.collect()} == {0.5}
