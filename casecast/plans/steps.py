"""Preprocessing steps exposed as standalone jobs, for inspecting one stage at a time."""

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, try_divide
from pyspark.sql.types import DataType

from casecast.functions.aggregates import centered_sum_of_squares, mean
from casecast.functions.errors import squared_error
from casecast.functions.numbers import nan_to_null, zero_if_missing
from casecast.functions.python import apply_elementwise
from casecast.functions.times import date_key, to_calendar_date, parse_day, parse_time
from casecast.operators.layout import multiply_partitions
from casecast.operators.panel import TIME_COLUMN, survey_countries
from casecast.operators.profile import aggregate_each
from casecast.operators.reports import ROW_KEY, actual, with_report_day
from casecast.operators.reshape import (
    drop_columns,
    select_features_and_target,
    fill_missing,
    melt,
    rename_columns,
)
from casecast.operators.timeseries import (
    add_missing_days,
    daily_last,
    daily_max,
    forward_fill_missing_days,
)
from casecast.plans.inputs import read_prepared, read_reports, read_survey
from casecast.schema import FEATURES, IDENTIFIERS, MASK, NUMERIC_COLUMNS, TARGET


def parse_survey_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey reading's raw time string with its parsed timestamp and date."""
    timestamped_df = _with_reading_time(read_survey(spark, data_dir))
    return timestamped_df.select(TIME_COLUMN, "observed_at", "survey_day")


def aggregate_survey_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide survey to one row per observed day with each country's maximum value."""
    survey = read_survey(spark, data_dir)
    return daily_max(
        _filter_dated_readings(survey), "survey_day", survey_countries(survey)
    ).drop("n_rows")


def forward_fill_survey_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing days in the survey's daily maxima, leaving existing nulls unfilled."""
    return forward_fill_missing_days(
        aggregate_survey_daily_max(spark, data_dir), "survey_day"
    )


def aggregate_survey_daily_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the wide survey to one row per calendar day with each country's last value that day."""
    survey = read_survey(spark, data_dir)
    readings = _filter_dated_readings(survey)
    daily_df = daily_last(
        readings, "survey_day", survey_countries(survey), ["observed_at"]
    )
    return add_missing_days(daily_df.drop("n_rows"), "survey_day")


def melt_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw survey to one row per reading and country, keeping missing values."""
    long_df = melt(read_survey(spark, data_dir), [TIME_COLUMN], "country", MASK)
    return long_df.withColumn(MASK, nan_to_null(MASK))


def parse_report_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw date string with its parsed timestamp (null if invalid)."""
    report_time = parse_time("report_date").alias("report_time")
    return read_reports(spark, data_dir).select("row_id", "report_date", report_time)


def parse_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw date string with its parsed date (null if invalid)."""
    return with_report_day(
        read_reports(spark, data_dir).select("row_id", "report_date")
    )


def build_report_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sortable ``yyyyMMdd`` date key for each report without a Python UDF."""
    key = date_key(parse_day("report_date")).alias("date_key")
    return read_reports(spark, data_dir).select("row_id", key)


def apply_user_function(
    spark: SparkSession,
    data_dir: str,
    function: Callable[
        [date], Any
    ] = lambda day: f"{day.year:04d}{day.month:02d}{day.day:02d}",
    result_type: DataType | str = "string",
) -> DataFrame:
    """Build a key from each report's date with a user-defined Python function."""
    key = apply_elementwise("report_day", function, result_type).alias("date_key")
    return with_report_day(read_reports(spark, data_dir)).select(
        "row_id", "report_day", key
    )


def drop_report_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the thirteen location identifier columns from the reports."""
    return drop_columns(read_reports(spark, data_dir), IDENTIFIERS)


def fill_missing_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports' numeric columns with null and NaN replaced by 0."""
    return fill_missing(
        read_reports(spark, data_dir).select("row_id", *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    )


def select_actual_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the target as ``actual`` for comparison with predictions."""
    target_df = fill_missing_report_values(spark, data_dir).select("row_id", TARGET)
    return rename_columns(target_df, {TARGET: "actual"})


def compute_report_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing case counts and add a column for cases per 100,000 people."""
    cases = zero_if_missing(TARGET)
    population = nan_to_null("population")
    column_exprs = {
        TARGET: cases,
        "cases_per_100k": try_divide(100_000 * cases, population),
    }
    return (
        read_reports(spark, data_dir)
        .withColumns(column_exprs)
        .select("row_id", *column_exprs)
    )


def compute_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each numeric column, ignoring null and NaN."""

    def build_aggregates(value: Column) -> list[Column]:
        return [F.sum(nan_to_null(value)).alias("total")]

    return aggregate_each(
        read_reports(spark, data_dir), NUMERIC_COLUMNS, build_aggregates
    )


def compute_target_sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's mean and total sum of squares (the denominator of R2)."""
    return read_reports(spark, data_dir).agg(
        count("*").alias("n_rows"),
        mean(actual()).alias("mean_actual"),
        centered_sum_of_squares(actual()).alias("total_ss"),
    )


def compute_target_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's squared deviation and variance share, to find rows that dominate R2."""
    target_stats = compute_target_sum_of_squares(spark, data_dir).first()
    squared_deviation = squared_error("actual", lit(target_stats.mean_actual))
    variance_share = try_divide(squared_deviation, lit(target_stats.total_ss))
    actuals = read_reports(spark, data_dir).select("row_id", actual())
    return actuals.withColumns(
        {"squared_deviation": squared_deviation, "variance_share": variance_share}
    )


def build_feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each prepared report to a feature array and a target for other ML libraries."""
    prepared_df = read_prepared(spark, data_dir).rows.select(
        "row_id", TARGET, *FEATURES
    )
    return select_features_and_target(prepared_df, TARGET, ROW_KEY)


def repartition_reports(
    spark: SparkSession, data_dir: str, factor: int = 2
) -> DataFrame:
    """Multiply the reports' partition count by ``factor`` to reduce memory use per task."""
    return multiply_partitions(read_reports(spark, data_dir), factor, *ROW_KEY)


def _with_reading_time(survey: DataFrame) -> DataFrame:
    timestamped_df = survey.withColumn("observed_at", parse_time(TIME_COLUMN))
    return timestamped_df.withColumn("survey_day", to_calendar_date("observed_at"))


def _filter_dated_readings(survey: DataFrame) -> DataFrame:
    return _with_reading_time(survey).filter(isnotnull("observed_at"))
