"""Tests for training jobs: recompute splits and metrics, and require a minimum holdout R2."""

import logging
import math

import numpy as np
import pandas as pd
import pytest

from casecast.catalog import get_jobs
from casecast.plans import exports
from casecast.plans.stored_runs import predictions
from casecast.schema import LABELS
from casecast.statements import load_sql_statements
from casecast.storage.versioned import VersionedTable
from tests import brute_force
from tests.support import r2, run_named_statement

MIN_R2 = 0.6


def read_labelled_reports(data_dir) -> pd.DataFrame:
    return (
        brute_force.read_prepared_reports(data_dir)
        .dropna(subset=list(LABELS))
        .reset_index(drop=True)
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("row_id", ignore_index=True)


def assert_scored(result_pdf, expected_pdf, min_r2=MIN_R2):
    assert result_pdf.row_id.tolist() == expected_pdf.row_id.tolist()
    assert result_pdf.actual.tolist() == expected_pdf.new_confirmed.tolist()
    test_pdf = result_pdf[result_pdf.is_test]
    assert np.isfinite(test_pdf.prediction).all()
    assert result_pdf.r2.unique().tolist() == [
        pytest.approx(r2(test_pdf.actual, test_pdf.prediction))
    ]
    assert result_pdf.r2[0] >= min_r2


def test_end_to_end_pipeline_reports_row_counts_and_r2(
    spark, medium_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "casecast"):
        summary = exports.run_end_to_end_pipeline(spark, medium_dir, tmp_path).first()
    prepared_pdf = run_named_statement(
        medium_dir, "files_to_prepared_table"
    ).to_pandas()
    readings_pdf = run_named_statement(medium_dir, "load_survey_files").to_pandas()
    n_labelled = len(prepared_pdf.dropna(subset=list(LABELS)))
    n_test = math.ceil(33 * n_labelled / 100)
    predictions_pdf = VersionedTable(spark, tmp_path / "predictions").read().toPandas()
    assert summary.asDict() == {
        "survey_days": readings_pdf.observed_at.dt.date.nunique(),
        "panel_rows": run_named_statement(medium_dir, "survey_files_to_panel").num_rows,
        "prepared_rows": len(prepared_pdf),
        "rejected_lines": run_named_statement(
            medium_dir, "rejected_report_lines"
        ).num_rows,
        "n_train": n_labelled - n_test,
        "n_test": n_test,
        "r2": pytest.approx(r2(predictions_pdf.actual, predictions_pdf.prediction)),
    }
    assert summary.r2 >= MIN_R2
    for stage in ("survey preparation", "report preparation", "learning"):
        assert caplog.text.count(f"{stage} took") == 1


@pytest.mark.parametrize(
    "name", [name for name in get_jobs() if name not in load_sql_statements()]
)
def test_empty_tables_produce_no_metrics(spark, empty_dir, name):
    for row in get_jobs()[name](spark, empty_dir).collect():
        assert not [value for value in row if isinstance(value, float)]
