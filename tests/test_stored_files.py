"""Tests that files are read completely and only changed data is written."""

import pyarrow.parquet as pq
import pytest

from casecast.operators.encoding import one_hot_columns
from casecast.plans.encodings import one_hot_encode_reports
from casecast.plans.inputs import read_reports, read_updates
from casecast.plans.updates import ReportTable, upsert_report_updates
from casecast.sources.delimited import read_delimited
from casecast.sources.lines import read_lines, read_listed_lines
from casecast.sources.tables import create_literal_df
from casecast.storage.versioned import VersionedTable
from tests.support import to_sorted_rows


@pytest.mark.parametrize("share", [0.0, 0.1, 1.0])
def test_schema_inference_handles_small_samples_and_bigint_overflow(
    spark, tmp_path, share
):
    lines = [
        "id,note,serial",
        f"0,rare,{10**19}",
        *(f"{row_id},," for row_id in range(1, 200)),
    ]
    (tmp_path / "sparse.csv").write_text("\n".join(lines))
    df = read_delimited(spark, tmp_path, sample_share=share)
    assert df.dtypes == [("id", "bigint"), ("note", "string"), ("serial", "string")]
    assert to_sorted_rows(df.dropna()) == [(0, "rare", str(10**19))]


def test_reads_subdirectories_and_file_names_with_special_characters(spark, tmp_path):
    nested_path = tmp_path / "2020" / "in [1] {a}%.csv"
    nested_path.parent.mkdir()
    nested_path.write_text("id\n2\n")
    (tmp_path / "top.csv").write_text("id\n1\n")
    assert to_sorted_rows(read_delimited(spark, tmp_path)) == [(1,), (2,)]
    assert read_lines(spark, tmp_path).count() == 4
    lines_df = read_listed_lines(spark, [str(nested_path)]).select(
        "file_name", "line_text"
    )
    assert to_sorted_rows(lines_df) == [
        (nested_path.name, "2"),
        (nested_path.name, "id"),
    ]


def test_one_hot_columns_avoid_case_insensitive_name_collisions(spark, tmp_path):
    df = create_literal_df(
        spark, [(1, "A"), (2, "a"), (3, "a_2")], "id int, land string"
    )
    table = VersionedTable(spark, tmp_path)
    table.write(one_hot_columns(df, ["land"]))
    stored_df = table.read()
    indicator_by_column = {
        field.name: field.metadata["indicator"] for field in stored_df.schema[1:]
    }
    assert indicator_by_column == {
        "land_A": "land_A",
        "land_a_3": "land_a",
        "land_a_2": "land_a_2",
    }
    assert to_sorted_rows(stored_df) == [(1, 1, 0, 0), (2, 0, 1, 0), (3, 0, 0, 1)]


def test_stored_indicator_sums_match_country_counts(spark, small_dir, tmp_path):
    stored_df = VersionedTable(spark, tmp_path).write(
        one_hot_encode_reports(spark, small_dir)
    )
    column_sums = stored_df.toArrow().to_pandas().sum()
    indicator_sums = {
        field.metadata["indicator"]: column_sums[field.name]
        for field in stored_df.schema[1:]
    }
    country_counts = (
        read_reports(spark, small_dir)
        .groupBy("country_name")
        .count()
        .dropna()
        .collect()
    )
    assert all(
        indicator_sums[f"country_name_{name}"] == count
        for name, count in country_counts
    )
    assert any(name.startswith("date_2020") for name in indicator_sums)


def test_merge_writes_only_changes_and_replay_is_noop(spark, small_dir, tmp_path):
    def count_rows_per_file():
        return {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("*.parquet")
        }

    updates_df = read_updates(spark, small_dir)
    upsert_report_updates(spark, small_dir, tmp_path)
    row_counts = count_rows_per_file()
    assert (
        sum(row_counts.values())
        <= read_reports(spark, small_dir).count() + updates_df.count()
    )
    ReportTable(spark, tmp_path).merge(updates_df, revision=1)
    assert count_rows_per_file() == row_counts
