"""Tests that random and approximate jobs stay within their guaranteed bounds."""

import math

import pandas as pd
import pytest

from casecast.plans import exports, holdouts, preparation, profiles
from casecast.schema import NUMERIC_COLUMNS, TEXT_FIELDS
from tests.support import assert_same_rows, to_sorted_rows, run_named_statement


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_reports_pandas(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/case_reports.parquet")


def test_sample_is_subset_of_prepared_rows(spark, awkward_dir):
    sample = preparation.sample_prepared_rows(spark, awkward_dir).collect()
    assert sorted(row.draw for row in sample) == [1, 2, 3, 4, 5]
    assert len({row.row_id for row in sample}) == 5
    assert {row[1:] for row in sample} < set(
        to_sorted_rows(run_named_statement(awkward_dir, "prepare_label_features"))
    )


def test_exact_split_has_exact_size_and_is_balanced_across_groups(spark, data_dir):
    reports_pdf = read_reports_pandas(data_dir)
    split_pdf = (
        holdouts.split_exact_fraction(spark, data_dir).toPandas().merge(reports_pdf)
    )
    assert len(split_pdf) == len(reports_pdf)
    assert split_pdf.is_test.sum() == math.ceil(33 * len(split_pdf) / 100)
    for group_key in [
        split_pdf.country_name,
        split_pdf.report_date,
        pd.qcut(split_pdf.row_id, 10, labels=False),
    ]:
        for _, is_test in split_pdf.is_test.groupby(group_key):
            assert abs(is_test.sum() - 0.33 * len(is_test)) <= 3 * math.sqrt(
                len(is_test)
            )


def test_approx_vocabulary_sizes_are_within_tolerance(spark, data_dir):
    reports_pdf = read_reports_pandas(data_dir)
    result = profiles.approx_vocabulary_sizes(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(TEXT_FIELDS)
    for name, n_null, estimate in result:
        assert n_null == reports_pdf[name].isna().sum()
        assert estimate == pytest.approx(reports_pdf[name].nunique(), rel=0.02)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    reports_pdf = read_reports_pandas(data_dir)
    result = profiles.approx_measure_quantiles(spark, data_dir).collect()
    assert len(result) == 5 * len(NUMERIC_COLUMNS)
    for name, percentile, n_values, value in result:
        values = reports_pdf[name].dropna()
        rank = len(values) * percentile / 100
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values)
        assert (values == value).any()
        assert (values < value).sum() <= rank + tolerance
        assert (values <= value).sum() >= rank - tolerance


def test_full_sample_infers_exact_schema(spark, awkward_dir):
    exact_profile = run_named_statement(awkward_dir, "infer_report_schema")
    expected = [
        (row[0], row[1], row[7], sum(row[2:6]), 0)
        for row in to_sorted_rows(exact_profile)
    ]
    assert_same_rows(exports.infer_schema_from_sample(spark, awkward_dir), expected)


def test_type_mismatches_are_counted_over_all_lines(spark, awkward_dir):
    exact_profile = (
        run_named_statement(awkward_dir, "infer_report_schema")
        .to_pandas()
        .set_index("column_name")
    )
    mismatch_counts = {
        "string": 0 * exact_profile.n_text,
        "double": exact_profile.n_text,
    }
    mismatch_counts["bigint"] = exact_profile.n_text + exact_profile.n_decimal
    result = exports.infer_schema_from_sample(
        spark, awkward_dir, sample_bytes=600
    ).collect()
    assert sum(row.n_misfits for row in result) > 0
    for row in result:
        assert row.n_misfits == mismatch_counts[row.column_type][row.column_name]
