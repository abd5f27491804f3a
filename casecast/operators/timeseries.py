"""Resampling of irregular time series to daily frequency.

Input is first aggregated to one row per series and day. All windows run on that result, so their
size is bounded by the date range regardless of how many input rows a series has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    sequence,
    unix_date,
    when,
)

from casecast.functions.aggregates import last_non_null
from casecast.functions.columns import ColumnOrName, column, columns_except
from casecast.functions.numbers import nan_to_null


def aggregate_daily(
    df: DataFrame,
    day: ColumnOrName,
    value_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each value column per series and observed day, and add an ``n_rows`` count.

    NaN is treated as null.
    """
    agg_exprs = [agg_func(nan_to_null(name)).alias(name) for name in value_cols]
    grouped = df.groupBy(*map(column, keys), column(day))
    return grouped.agg(count("*").alias("n_rows"), *agg_exprs)


def daily_max(
    df: DataFrame,
    day: ColumnOrName,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each column's maximum per series and observed day."""
    return aggregate_daily(df, day, value_cols, F.max, keys)


def daily_last(
    df: DataFrame,
    day: ColumnOrName,
    value_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each column's last non-null value by ``order_by`` per series and observed day."""
    return aggregate_daily(
        df, day, value_cols, lambda col: last_non_null(col, *order_by), keys
    )


def forward_fill_missing_days(
    daily_df: DataFrame,
    day: str,
    keys: Sequence[str] = (),
    end_date: Column | None = None,
) -> DataFrame:
    """Forward-fill missing days with the series' previous row, flagged ``is_padded``.

    Whole rows are copied, so a null on an observed day is preserved and propagated.
    ``daily_df`` must have one row per series and non-null day. Each series ends on its last
    observed day, or on ``end_date`` if that is later.
    """
    last_day = column(day) if end_date is None else greatest(column(day), end_date)
    fill_end = coalesce(date_sub(_next_observed_day(day, keys), 1), last_day)
    # Use epoch days so the sequence does not depend on the session time zone.
    epoch_day = unix_date(column(day))
    return (
        daily_df.withColumn("_covers_to", unix_date(fill_end))
        .withColumn("_day", explode(sequence(epoch_day, "_covers_to")))
        .withColumn("is_padded", F.col("_day") > epoch_day)
        .withColumn(day, date_from_unix_date("_day"))
        .drop("_covers_to", "_day")
    )


def add_missing_days(df: DataFrame, day: str, keys: Sequence[str] = ()) -> DataFrame:
    """Insert a row of nulls for each missing day within a daily series."""
    masked_cols = {
        name: when(~F.col("is_padded"), column(name))
        for name in columns_except(df, day, *keys)
    }
    return (
        forward_fill_missing_days(df, day, keys)
        .withColumns(masked_cols)
        .drop("is_padded")
    )


def find_date_gaps(df: DataFrame, day: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the contiguous ranges of missing days between observed days of each series."""
    intervals = (
        df.select(*map(column, keys), column(day))
        .distinct()
        .select(
            *map(column, keys),
            date_add(column(day), 1).alias("gap_start"),
            date_sub(_next_observed_day(day, keys), 1).alias("gap_end"),
        )
    )
    gaps = intervals.withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
    return gaps.filter(F.col("gap_days") > 0)


def lookback_window(
    day: str, keys: Sequence[str], max_lag: int, min_lag: int
) -> WindowSpec:
    """Return a per-series window from ``max_lag`` to ``min_lag`` calendar days before each row."""
    window = Window.partitionBy(*map(column, keys)).orderBy(unix_date(column(day)))
    return window.rangeBetween(-max_lag, -min_lag)


def _next_observed_day(day: str, keys: Sequence[str]) -> Column:
    return lead(column(day)).over(
        Window.partitionBy(*map(column, keys)).orderBy(column(day))
    )
