"""Tests for the text file readers. All files, including malformed lines, are synthetic."""

import gzip

import pytest

from casecast.plans import exports
from casecast.sources.delimited import COMMON_MISSING_TOKENS, read_delimited
from casecast.sources.lines import LINE_KEY, read_lines
from casecast.storage.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    write_export_files,
    session_settings,
    run_named_statement,
)


def test_report_exports_load_identically_from_dir_and_table(
    spark, awkward_dir, tmp_path
):
    export_dir = write_export_files(awkward_dir, "report_files", tmp_path)
    result = exports.write_reports(spark, export_dir, tmp_path / "out")
    assert_same_rows(
        result.accepted.drop(*LINE_KEY),
        run_named_statement(awkward_dir, "load_report_files"),
    )
    expected = run_named_statement(awkward_dir, "rejected_report_lines").drop_columns(
        "file_id"
    )
    assert set(expected["reason"].to_pylist()) == {"field_count", "bad_number"}
    assert_same_rows(result.rejected.drop("file_id", "file_name"), expected)


def test_survey_exports_load_identically_from_dir_and_table(
    spark, awkward_dir, tmp_path
):
    export_dir = write_export_files(awkward_dir, "survey_files", tmp_path)
    readings_df = exports.read_survey_exports(spark, export_dir, tmp_path / "out")
    assert_same_rows(readings_df, run_named_statement(awkward_dir, "load_survey_files"))
    rejected_df = VersionedTable(spark, tmp_path / "out/rejected_survey_lines").read()
    expected = run_named_statement(awkward_dir, "rejected_survey_lines").drop_columns(
        "file_id"
    )
    assert_same_rows(rejected_df.drop("file_id", "file_name"), expected)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["head", *("" if i % 50 == 0 else f"line {i}" for i in range(3000))]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(b"other\nrow\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
    expected = [("large.csv", "head", i, line) for i, line in enumerate(lines, start=1)]
    expected += [
        ("small.csv.gz", "other", 1, "other"),
        ("small.csv.gz", "other", 2, "row"),
    ]
    assert lines_df.rdd.getNumPartitions() > 10
    assert_same_rows(lines_df.drop("file_id"), expected)


def test_large_file_in_table_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("casecast.sources.lines.LARGE_FILE_BYTES", 1000)
    text_expr = "repeat('line\\n', if(id = 0, 5000, 2)) AS file_text"
    files_df = spark.range(100, numPartitions=100).selectExpr(
        "id AS file_id", "'' AS file_name", text_expr
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines_pdf = (
            read_lines(spark, files_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    large_file_pdf = lines_pdf[lines_pdf.file_id == 0]
    assert len(lines_pdf) == 5001 + 99 * 3
    assert sorted(large_file_pdf.line_no) == list(range(1, 5002))
    assert large_file_pdf.task.nunique() > 4


def test_only_empty_fields_are_null_and_codes_keep_leading_zeros(spark, tmp_path):
    csv_path = tmp_path / "reports.csv"
    csv_path.write_text(
        'key,date,3166-1,code,cases\nNA,2020-03-08,"a, ""b""",01,5\nFR,,"",,\n'
    )
    df = read_delimited(spark, csv_path.as_uri(), text_columns=["code"])
    assert [data_type for _, data_type in df.dtypes] == ["string"] * 4 + ["bigint"]
    assert_same_rows(df, [("NA", "2020-03-08", 'a, "b"', "01", 5), ("FR", *[None] * 4)])


def test_type_inference_ignores_missing_value_tokens(spark, tmp_path):
    csv_path = tmp_path / "survey.csv"
    csv_path.write_text(
        "DateTime;st. bert;silent\n2020-03-08 02:30:00;N/A;\n2020-03-09;2.5;null\n"
    )
    df = read_delimited(spark, csv_path, ";", COMMON_MISSING_TOKENS)
    assert df.dtypes == [
        ("DateTime", "string"),
        ("st. bert", "double"),
        ("silent", "double"),
    ]
    assert_same_rows(
        df, [("2020-03-08 02:30:00", None, None), ("2020-03-09", 2.5, None)]
    )


def test_type_mismatch_outside_sample_raises(spark, tmp_path):
    csv_path = tmp_path / "counts.csv"
    csv_path.write_text("cases\n" + "1\n" * 2000 + "<5\n")
    df = read_delimited(spark, csv_path, sample_share=0.01)
    assert df.dtypes == [("cases", "bigint")]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        df.collect()
