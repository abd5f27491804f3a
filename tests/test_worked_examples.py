"""Tests comparing job output on eight synthetic reports with hand-calculated results."""

import math
from datetime import date

import pyarrow as pa
import pytest

from casecast.catalog import get_jobs
from tests import tables
from tests.support import assert_same_rows

REPORTS = [
    (1, "A", "2020-03-01", "alba", 0, 2.0, 2.0),
    (2, "A", "2020-03-02", "alba", 0, 9.0, 11.0),
    (3, "A", "2020-03-02", "alba", 0, 4.0, None),
    (4, "A", "2020-03-04", "alba", 0, 10.0, None),
    (5, "A", "2020-03-08", "alba", 0, 5.0, math.nan),
    (6, "B", "2020-03-02", "Alba", 0, 1.0, 1.0),
    (7, "B", "2020-02-30", "alba", 0, None, None),
    (8, "C", "2020-03-03", "alba", 1, 3.0, None),
]
REPORT_COLUMNS = "row_id location_key report_date country_name aggregation_level new_confirmed total_confirmed"
READINGS = [
    ("2020-03-01", 20.0),
    ("2020-03-01 12:00:00", 10.0),
    ("2020-03-02", 30.0),
    ("2020-03-04", None),
]
UPDATES = [(1, 20.0), (1, 20.0), (2, math.nan)]


def march_date(day):
    return date(2020, 3, day)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_data = {
        "case_reports": (REPORT_COLUMNS, REPORTS),
        "mask_survey": ("date_time alba", READINGS),
        "report_updates": ("update_id new_confirmed", UPDATES),
    }
    template_tables = tables.make_edge_case_tables()
    input_tables = {}
    for table_name, (column_names, rows) in input_data.items():
        records = [dict(zip(column_names.split(), row)) for row in rows]
        input_tables[table_name] = pa.Table.from_pylist(
            records, template_tables[table_name].schema
        )
    input_tables["mask_survey"] = input_tables["mask_survey"].select(
        ["date_time", "alba"]
    )
    data_dir = tables.write(input_tables, tmp_path_factory.mktemp("worked"))
    return lambda job_name: get_jobs()[job_name](spark, data_dir)


def test_survey_value_age_counts_days_since_last_non_null_reading(run):
    age_by_row_id = {2: 0, 3: 0, 4: 2, 5: 6, 8: 1}
    expected = [
        (1, march_date(1), 20.0, 0),
        (6, None, None, None),
        (7, None, None, None),
    ]
    expected += [
        (row_id, march_date(2), 30.0, age) for row_id, age in age_by_row_id.items()
    ]
    assert_same_rows(run("survey_value_age"), expected)


def test_join_coverage_and_name_variants_detect_country_case_mismatch(run):
    expected = [("alba", True, 7, 1, 1, 3, 1, 1), ("Alba", False, 1, 0, 1, 0, 0, 0)]
    assert_same_rows(run("survey_join_coverage"), expected)
    assert_same_rows(run("country_name_variants"), [("Alba", 1, "alba", True)])


def test_lag_correlation_pairs_non_null_readings_with_later_cases(run):
    stats_by_lag = {
        0: (2, 1.0),
        1: (2, -1.0),
        2: (2, 1.0),
        3: (1, None),
        6: (1, None),
        7: (1, None),
    }
    expected = [("alba", lag, *stats_by_lag.get(lag, (0, None))) for lag in range(29)]
    assert_same_rows(run("mask_lag_correlation"), expected)


def test_drift_deduplicates_updates(run):
    stddev = math.sqrt(236 / 8 - 4.25**2)
    expected = [("new_confirmed", 4.25, stddev, 10.0, 5.75 / stddev, 1, 1 / 8, 1 / 2)]
    assert_same_rows(
        run("measure_drift").filter("column_name = 'new_confirmed'"), expected
    )


def test_only_revised_day_is_flagged_as_duplicate(run):
    duplicates_df = run("repeated_location_days").drop("crosses_holdout")
    assert_same_rows(duplicates_df, [("A", march_date(2), 2, 2, 2, 3)])


def test_last_value_series_zero_fills_missing_days(run):
    series_df = run("location_series_last").filter("location_key = 'A'")
    values_by_day = {1: (1, 2.0), 2: (2, 4.0), 4: (1, 10.0), 8: (1, 5.0)}
    expected = [
        (march_date(day), *values_by_day.get(day, (0, 0.0))) for day in range(1, 9)
    ]
    assert_same_rows(
        series_df.select("report_day", "n_reports", "new_confirmed"), expected
    )


def test_forward_fill_copies_previous_day_including_missing_values(run):
    series_df = run("location_series_max_pad").filter("location_key = 'A'")
    totals = [2.0, 11.0, 11.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    expected = [
        (march_date(day), day in (3, 5, 6, 7), total)
        for day, total in enumerate(totals, 1)
    ]
    assert_same_rows(
        series_df.select("report_day", "is_padded", "total_confirmed"), expected
    )


def test_snapshot_uses_latest_non_missing_value_per_column(run):
    columns = ("location_key", "last_day", "new_confirmed", "total_confirmed")
    expected = [
        ("A", march_date(8), 5.0, 11.0),
        ("B", march_date(2), 1.0, 1.0),
        ("C", march_date(3), 3.0, None),
    ]
    assert_same_rows(run("latest_report_snapshot").select(*columns), expected)


def test_rolling_weekly_totals_use_calendar_days_per_aggregation_level(run):
    expected = [
        ("alba", 0, march_date(1), 1, 2.0, 2.0, 20.0),
        ("alba", 0, march_date(2), 1, 4.0, 6.0, 30.0),
        ("alba", 0, march_date(4), 1, 10.0, 16.0, 0.0),
        ("alba", 0, march_date(8), 1, 5.0, 19.0, None),
        ("alba", 1, march_date(3), 1, 3.0, 3.0, 30.0),
        ("Alba", 0, march_date(2), 1, 1.0, 1.0, None),
    ]
    assert_same_rows(run("country_daily_cases_and_masks"), expected)


class TrainingIntercepted(Exception):
    """Raised to stop a job just before training and capture its training data."""
