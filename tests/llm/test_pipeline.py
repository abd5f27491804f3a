"""Tests that each pipeline stage removes exactly the content it targets."""

import corpus_pipeline
from casecast.sources.tables import create_literal_df
from casecast.storage.versioned import VersionedTable
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    prose,
)


def test_each_stage_removes_expected_content(spark, tmp_path):
    passage = prose("passage", 55)
    item = prose("item", 30)
    texts = [
        *(prose(seed, 150) for seed in range(40)),
        f"{prose(40)} {passage}",
        f"{passage} {prose(41)}",
        f"{prose(42)} {apply_random_edits(item, 2, 0)}",
        apply_random_edits(prose(0, 150), 2, 1),
        "too short",
    ]
    docs_df = make_documents_df(spark, texts)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_literal_df(spark, [(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path), tmp_path / "stages")
    )

    for (name, _), expected_count in zip(corpus_pipeline.STAGES, (44, 43, 43, 42)):
        stage_df = VersionedTable(spark, tmp_path / "stages" / name).read()
        assert stage_df.dtypes == docs_df.dtypes
        assert [row.doc_id for row in collect_sorted(stage_df)] == list(
            range(expected_count)
        )
    assert [row.text.strip() for row in result] == [*texts[:40], prose(40), prose(41)]
    assert all(row.n_chars == len(row.text) for row in result)
