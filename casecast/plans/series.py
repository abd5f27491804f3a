"""Jobs that treat each location's reports as a time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from casecast.functions.aggregates import last_non_null
from casecast.functions.numbers import nan_to_null
from casecast.functions.times import parse_time
from casecast.operators.features import with_mask
from casecast.operators.panel import build_daily_panel
from casecast.operators.ranking import with_row_number
from casecast.operators.reports import (
    actual,
    filter_dated_reports,
    last_loaded_reports,
    with_report_day,
)
from casecast.operators.reshape import fill_missing, melt
from casecast.operators.timeseries import (
    add_missing_days,
    daily_last,
    daily_max,
    lookback_window,
    find_date_gaps,
    forward_fill_missing_days,
)
from casecast.plans.inputs import read_reports, read_survey
from casecast.schema import LEVEL, LOCATION_DAY, NUMERIC_COLUMNS

# Counts apply to a single day; conditions carry forward until the next report.
DAILY_COUNTS = (
    "new_confirmed",
    "new_deceased",
    "new_recovered",
    "new_tested",
    "new_hospitalized",
)
CONDITION_COLUMNS = (
    "total_confirmed",
    "mobility_workplaces",
    "stringency_index",
    "average_temperature",
)

_LOCATION_KEY = ("location_key",)
_REPORT_ORDER = ("report_time", "row_id")


def sort_reports_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the reports in timestamp order, with nulls last and ties broken by load order."""
    report_time = parse_time("report_date").alias("report_time")
    timestamped_df = read_reports(spark, data_dir).select(
        "row_id", "location_key", report_time
    )
    return with_row_number(
        timestamped_df, [asc_nulls_last("report_time"), "row_id"], "sort_position", 1
    )


def melt_report_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the reports to one row per report and numeric column, keeping missing values."""
    reports = with_report_day(read_reports(spark, data_dir))
    long_df = melt(
        reports,
        ["row_id", *LOCATION_DAY],
        "measure_name",
        "measure_value",
        NUMERIC_COLUMNS,
    )
    value = nan_to_null("measure_value").alias("measure_value")
    return long_df.select("row_id", "measure_name", *LOCATION_DAY, value)


def location_series_max_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's condition columns to daily maxima, forward-filling missing days."""
    reports = filter_dated_reports(read_reports(spark, data_dir))
    daily_df = daily_max(reports, "report_day", CONDITION_COLUMNS, _LOCATION_KEY)
    series = forward_fill_missing_days(daily_df, "report_day", _LOCATION_KEY)
    return fill_missing(series, CONDITION_COLUMNS).select(
        *LOCATION_DAY, "is_padded", *CONDITION_COLUMNS
    )


def location_series_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's counts to the last value per day, zero-filling missing days."""
    reports = filter_dated_reports(read_reports(spark, data_dir))
    daily_df = daily_last(
        reports, "report_day", DAILY_COUNTS, _REPORT_ORDER, _LOCATION_KEY
    )
    series = add_missing_days(daily_df, "report_day", _LOCATION_KEY)
    return fill_missing(series, ["n_rows", *DAILY_COUNTS]).withColumnRenamed(
        "n_rows", "n_reports"
    )


def latest_report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each numeric column per location, regardless of age."""
    latest_values = [
        last_non_null(nan_to_null(name), *_REPORT_ORDER).alias(name)
        for name in NUMERIC_COLUMNS
    ]
    by_location = filter_dated_reports(read_reports(spark, data_dir)).groupBy(
        *_LOCATION_KEY
    )
    return by_location.agg(F.max("report_day").alias("last_day"), *latest_values)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing days between each location's consecutive reports."""
    return find_date_gaps(
        filter_dated_reports(read_reports(spark, data_dir)), "report_day", _LOCATION_KEY
    )


def country_daily_cases_and_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling 7-day cases by country and level, with the mask-wearing percentage.

    Aggregation levels overlap, so they are summed separately. Duplicate reports are resolved by
    keeping the last one loaded.
    """
    series_keys = ["country_name", LEVEL]
    daily_df = (
        last_loaded_reports(read_reports(spark, data_dir), *series_keys, actual())
        .dropna(subset=series_keys)
        .groupBy(*series_keys, "report_day")
        .agg(count("*").alias("n_locations"), F.sum("actual").alias("new_cases"))
        .withColumn(
            "cases_7_days",
            F.sum("new_cases").over(lookback_window("report_day", series_keys, 6, 0)),
        )
    )
    return with_mask(daily_df, build_daily_panel(read_survey(spark, data_dir)))
