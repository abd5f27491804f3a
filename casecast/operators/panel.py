"""Resample the wide, irregular mask survey into a panel with one row per day and country.

There are two modes. ``max_pad`` takes the daily maximum and forward-fills days without readings
from the previous observed day. ``last`` takes each day's latest value and does not forward-fill.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from casecast.functions.aggregates import last_non_null
from casecast.functions.columns import item_at, columns_except
from casecast.functions.numbers import zero_if_missing
from casecast.functions.times import to_calendar_date, parse_time
from casecast.operators.reshape import melt, melt_by_index, with_materialized_column
from casecast.operators.timeseries import (
    daily_max,
    forward_fill_missing_days,
    aggregate_daily,
)
from casecast.schema import MASK
from casecast.storage.workspace import checkpoint

log = logging.getLogger(__name__)

MAX_PAD = "max_pad"
LAST = "last"
MODES = (MAX_PAD, LAST)
TIME_COLUMN = "date_time"


@dataclass(frozen=True)
class SurveyCounts:
    """Row and day counts for the survey used to build a panel."""

    input_rows: int
    rows_left_out: int
    observed_days: int


def survey_countries(survey: DataFrame, time_column: str = TIME_COLUMN) -> list[str]:
    """Return the surveyed countries: every column except the time column."""
    return columns_except(survey, time_column)


def aggregate_survey_daily(
    survey: DataFrame, modes: Sequence[str], time_column: str = TIME_COLUMN
) -> DataFrame:
    """Compute ``n_rows`` and one value per mode for each observed ``survey_day`` and ``country``.

    A value is null if the country has no reading that day. Readings without a valid timestamp are
    grouped under a null day. This aggregation is the only step that processes every reading, and
    it also supports streaming DataFrames.
    """
    if not set(modes) <= set(MODES):
        raise ValueError(f"the panel modes are {MODES}, not {tuple(modes)}")
    countries = survey_countries(survey, time_column)
    parsed_df = with_materialized_column(survey, "_time", parse_time(time_column))
    dated_df = parsed_df.withColumn("survey_day", to_calendar_date("_time"))
    if LAST not in modes:
        long_df = melt_by_index(dated_df, ["survey_day"], "country", MAX_PAD, countries)
        daily_df = daily_max(long_df, "survey_day", [MAX_PAD], ["country"])
        return daily_df.withColumn("country", item_at(countries, "country"))

    # Spark sorts to find last values, so aggregate the readings before melting them.
    def aggregate_modes(reading: Column) -> Column:
        max_exprs = [F.max(reading).alias(MAX_PAD)] if MAX_PAD in modes else []
        return struct(*max_exprs, last_non_null(reading, "_time").alias(LAST))

    wide_df = aggregate_daily(dated_df, "survey_day", countries, aggregate_modes)
    daily_df = melt(wide_df, ["survey_day", "n_rows"], "country", "modes")
    return daily_df.select("country", "survey_day", "n_rows", "modes.*")


def fill_calendar_gaps(daily_df: DataFrame) -> DataFrame:
    """Add missing days and ``is_padded`` to :func:`aggregate_survey_daily` output; nulls remain."""
    dated_df = daily_df.filter(isnotnull("survey_day")).drop("n_rows")
    filled_df = forward_fill_missing_days(dated_df, "survey_day", ["country"])
    if LAST in daily_df.columns:
        return filled_df.withColumn(LAST, when(~col("is_padded"), col(LAST)))
    return filled_df


def build_daily_panel(
    survey: DataFrame, mode: str = MAX_PAD, time_column: str = TIME_COLUMN
) -> DataFrame:
    """Build the ``survey_day, country, percent_wearing_mask`` panel, with 0 for missing values."""
    return _zero_filled_panel(aggregate_survey_daily(survey, [mode], time_column), mode)


def build_panel_with_counts(
    survey: DataFrame, mode: str = MAX_PAD, time_column: str = TIME_COLUMN
) -> tuple[DataFrame, SurveyCounts]:
    """Return the :func:`build_daily_panel` result and input counts from one survey scan."""
    daily_df = checkpoint(aggregate_survey_daily(survey, [mode], time_column))
    first_country_df = daily_df.filter(
        col("country") == survey_countries(survey, time_column)[0]
    )
    undated_rows = when(isnull("survey_day"), col("n_rows"))
    totals = first_country_df.agg(
        F.sum("n_rows"), F.sum(undated_rows), count("survey_day")
    ).first()
    counts = SurveyCounts(*(total or 0 for total in totals))
    log.info("%s panel: %s", mode, counts)
    return _zero_filled_panel(daily_df, mode), counts


def build_combined_panel(daily_df: DataFrame) -> DataFrame:
    """Build a panel with a column per mode from :func:`aggregate_survey_daily` in both modes."""
    return fill_calendar_gaps(daily_df).select(
        "survey_day",
        "country",
        *(zero_if_missing(mode).alias(f"percent_{mode}") for mode in MODES),
        "is_padded",
    )


def observed_values(survey: DataFrame) -> DataFrame:
    """Return each country's daily maximum on days it has a reading, without filling gaps."""
    daily_df = aggregate_survey_daily(survey, [MAX_PAD]).dropna()
    return daily_df.select("survey_day", "country", col(MAX_PAD).alias(MASK))


def panel_from_readings(
    readings: DataFrame, countries: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ``max_pad`` panel and the number of observed days from long-format readings.

    ``countries`` must be distinct. Each country gets a row for every observed day, even if it
    has no readings of its own.
    """
    observed_day = to_calendar_date("observed_at").alias("survey_day")
    daily_max_df = checkpoint(daily_max(readings, observed_day, [MASK], ["country"]))
    # The array size is bounded by the number of calendar days, regardless of the reading count.
    calendar_df = daily_max_df.agg(collect_set("survey_day").alias("days"))
    daily_df = (
        countries.select("country", calendar_df.scalar().alias("days"))
        .select(explode("days").alias("survey_day"), "country")
        .join(
            daily_max_df.withColumnRenamed(MASK, MAX_PAD),
            ["survey_day", "country"],
            "left",
        )
    )
    return (
        _zero_filled_panel(daily_df, MAX_PAD),
        calendar_df.select(size("days")).first()[0],
    )


def _zero_filled_panel(daily_df: DataFrame, mode: str) -> DataFrame:
    return fill_calendar_gaps(daily_df).select(
        "survey_day", "country", zero_if_missing(mode).alias(MASK)
    )
