"""Shared transformations for case reports and their updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from casecast.functions.columns import columns_except
from casecast.functions.numbers import nan_to_null, zero_if_missing
from casecast.functions.times import to_calendar_date, parse_day, parse_time
from casecast.operators.merging import latest_per_key
from casecast.operators.reshape import with_materialized_column
from casecast.schema import LOCATION_DAY, NUMERIC_COLUMNS, TARGET

ROW_KEY = ("row_id",)

# For each location and day, keep the most recently issued version, breaking ties by the larger ID.
# Historical rows have no issue time, so any update takes precedence over them.
PRECEDENCE = ("issued_at", "source_id")


def with_report_day(reports: DataFrame) -> DataFrame:
    """Add ``report_day``, null where the date string is missing or invalid."""
    return with_materialized_column(reports, "report_day", parse_day("report_date"))


def filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a valid date, adding ``report_time`` and ``report_day``."""
    parsed_df = with_materialized_column(
        reports, "report_time", parse_time("report_date")
    )
    valid_df = parsed_df.filter(col("report_time").isNotNull())
    return valid_df.withColumn("report_day", to_calendar_date("report_time"))


def filter_undated_reports(reports: DataFrame) -> DataFrame:
    """Return reports whose date string is missing or invalid, unchanged."""
    return reports.filter(parse_day("report_date").isNull())


def actual() -> Column:
    """Return the training target (new cases) as ``actual``, with 0 for missing values."""
    return zero_if_missing(TARGET).alias("actual")


def country_or_empty() -> Column:
    """Return the ``country`` grouping key: the exact name, or an empty string if null."""
    return coalesce("country_name", lit("")).alias("country")


def last_loaded_reports(reports: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Select ``value_cols`` from the most recently loaded report for each location and day."""
    projected_df = filter_dated_reports(reports).select(
        *LOCATION_DAY, *ROW_KEY, *value_cols
    )
    return latest_per_key(projected_df, LOCATION_DAY, ROW_KEY)


def latest_history_versions(reports: DataFrame) -> DataFrame:
    """Return the latest historical version for each location and day."""
    history_df = reports.withColumn("issued_at", lit(None).cast("timestamp_ntz"))
    return _latest_versions(history_df, "history", "row_id")


def latest_update_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each location and day.

    The output has the same columns as :func:`latest_history_versions`.
    """
    return _latest_versions(updates, "update", "update_id")


def _latest_versions(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    versions_df = filter_dated_reports(df).select(
        *LOCATION_DAY,
        col(id_column).alias("source_id"),
        "issued_at",
        "country_name",
        *(nan_to_null(name).alias(name) for name in NUMERIC_COLUMNS),
    )
    latest_df = latest_per_key(versions_df, LOCATION_DAY, PRECEDENCE)
    value_cols = columns_except(latest_df, *LOCATION_DAY)
    return latest_df.select(*LOCATION_DAY, lit(origin).alias("origin"), *value_cols)
