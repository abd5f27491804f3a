"""Tests that every operator handles nulls, duplicate rows, long texts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from casecast.concurrency import run_concurrently
from casecast.llm import jobs
from casecast.sources.tables import create_literal_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
)

TEXTS = [*EDGE_CASE_TEXTS, prose("long", 30_000), *map(prose, range(40))]
ROWS = [
    *(
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(TEXTS)
    ),
    *[(100, prose("repeated"), "en", "web", 1)] * 2,
    (101, prose("no metadata"), None, None, None),
    (None, prose("no id"), "en", "web", -1),
    (None, None, None, None, None),
]
LABELS = [
    (8, 1, 0),
    (8, 0, 1),
    (9, None, None),
    (None, 1, 1),
    (10, 1, 0),
    (11, 0, 1),
    (0, 0, 0),
]

# Expected output of each job for null or empty text.
EXPECTED_WITHOUT_TEXT = {
    jobs.benchmark_contamination: {
        "contaminated": False,
        "n_items": 0,
        "item_id": None,
    },
    jobs.quality_scores: {"score": 0.0, "kept": False},
    jobs.license_labels: {"n_words": 0, "n_base": 0, "first_word": None, "labels": ""},
    jobs.toxicity_scores: {"score": 0.0, "predicted": 0, "spans": []},
    jobs.near_duplicate_groups: {"n_shingles": 0},
    jobs.mixture_plan: {"n_tokens": 0, "domain": None, "copies": 0},
    jobs.likelihood_scores: {"n_tokens": 1, "n_known": 1},
    jobs.quality_verdicts: {"n_words": 0, "base_failed": True, "kept": False},
    jobs.passage_removals: {"n_words": 0, "n_removed": 0},
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Directories of edge-case tables and empty tables, both with conflicting column names."""
    items = [(1, None), (2, ""), *[(None, prose(3, 30))] * 2]
    tables = {
        "documents": create_literal_df(spark, ROWS, DOCUMENT_SCHEMA),
        "labels": create_literal_df(
            spark, LABELS, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_literal_df(spark, items, "item_id long, text string"),
    }
    edge_case_path, empty_path = (
        str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")
    )
    for name, df in tables.items():
        extended_df = df.withColumns(
            {column: lit("extra") for column in CONFLICTING_COLUMNS}
        )
        extended_df.coalesce(2).write.parquet(f"{edge_case_path}/{name}.parquet")
        extended_df.limit(0).write.parquet(f"{empty_path}/{name}.parquet")
    return edge_case_path, empty_path


def run_on_edge_case_and_empty_tables(spark, job, folders):
    edge_case_path, empty_path = folders
    return run_concurrently(
        spark,
        lambda: job(spark, edge_case_path).toArrow(),
        lambda: job(spark, empty_path).toArrow(),
    )


@pytest.mark.parametrize("job", EXPECTED_WITHOUT_TEXT, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_input_row(spark, folders, job):
    result, empty_result = run_on_edge_case_and_empty_tables(spark, job, folders)
    assert (len(empty_result), empty_result.schema.names) == (0, result.schema.names)
    assert Counter(result["doc_id"].to_pylist()) == Counter(row[0] for row in ROWS)
    for row in result.to_pylist():
        if row["doc_id"] in (0, 1, 2):
            assert {
                name: row[name] for name in EXPECTED_WITHOUT_TEXT[job]
            } == EXPECTED_WITHOUT_TEXT[job]


def test_pipeline_preserves_extra_columns(spark, folders):
    result, empty_result = run_on_edge_case_and_empty_tables(
        spark, corpus_pipeline.run, folders
    )
    assert (len(empty_result), empty_result.schema.names) == (0, result.schema.names)
    contaminated_id = TEXTS.index(prose(3))
    expected_ids = [
        *(n for n in range(len(EDGE_CASE_TEXTS), len(TEXTS)) if n != contaminated_id),
        100,
        101,
        None,
    ]
    assert Counter(result["doc_id"].to_pylist()) == Counter(expected_ids)
    assert {
        value for name in CONFLICTING_COLUMNS for value in result[name].to_pylist()
    } == {"extra"}
