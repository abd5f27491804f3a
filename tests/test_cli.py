"""Tests for the CLI, run in the test Spark session."""

import pytest

from casecast.catalog import get_jobs
from casecast.cli import main
from casecast.sources.lines import LINE_KEY
from casecast.storage.versioned import VersionedTable
from tests.support import assert_same_rows, write_export_files, run_named_statement


def test_list_describes_every_job(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(get_jobs())


def test_run_writes_result(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "gaps")
    main(["run", "reporting_gaps", "--data", awkward_dir, "--result", result_path])
    assert_same_rows(
        spark.read.parquet(result_path),
        run_named_statement(awkward_dir, "reporting_gaps"),
    )


def test_run_rejects_unsupported_job_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "reporting_gaps", "--data", awkward_dir, "--seed", "1"])
    assert "takes no --seed" in capsys.readouterr().err


def test_second_run_on_export_dirs_overwrites_table(
    spark, awkward_dir, tmp_path, capsys
):
    path_args = [
        f"--reports={write_export_files(awkward_dir, 'report_files', tmp_path)}",
        f"--survey={write_export_files(awkward_dir, 'survey_files', tmp_path)}",
        f"--output={tmp_path.as_uri()}/out",
    ]
    main(["prepare", *path_args])
    main(["score", *path_args])
    prepared_df = VersionedTable(spark, tmp_path / "out/prepared").read()
    assert_same_rows(
        prepared_df.drop(*LINE_KEY),
        run_named_statement(awkward_dir, "files_to_prepared_table"),
    )
    assert "rejected_lines" in capsys.readouterr().out
