"""Projection and reshaping helpers with column name validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, posexplode

from casecast.functions.columns import (
    column,
    item_at,
    columns_except,
    quote_identifier,
    require_columns,
)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns, raising an error if any is missing."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously so names can be swapped, raising an error if any is missing."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def with_materialized_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Spark inlines a plain expression into every downstream filter on it, but does not inline the
    output of a generator such as ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def fill_missing(df: DataFrame, names: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null and NaN with a constant in the named numeric columns."""
    require_columns(df, names)
    return df.fillna(value, [quote_identifier(name) for name in names])


def melt(
    df: DataFrame,
    ids: Sequence[str],
    name_column: str,
    value_column: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot ``values`` (by default all non-ID columns) into name/value rows, keeping nulls."""
    values = columns_except(df, *ids) if values is None else values
    long_df = melt_by_index(df, ids, name_column, value_column, values)
    return long_df.withColumn(name_column, item_at(values, name_column))


def melt_by_index(
    df: DataFrame,
    ids: Sequence[str],
    index_column: str,
    value_column: str,
    values: Sequence[str],
) -> DataFrame:
    """Unpivot like :func:`melt`, but emit each column's index in ``values`` for faster grouping."""
    require_columns(df, [*ids, *values])
    exploded = posexplode(array(*map(column, values))).alias(index_column, value_column)
    return df.select(*map(column, ids), exploded)


def select_features_and_target(
    df: DataFrame, target: str, keys: Sequence[str]
) -> DataFrame:
    """Select the keys and ``target``, assembling all other columns into a ``features`` array."""
    require_columns(df, [*keys, target])
    features = [
        column(name).cast("double") for name in columns_except(df, target, *keys)
    ]
    return df.select(
        *map(column, keys),
        array(*features).alias("features"),
        column(target).alias("target")
    )
