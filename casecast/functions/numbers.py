"""Numeric parsing and missing-value handling. Both null and NaN count as missing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, when

from casecast.functions.columns import ColumnOrName, column

# Stricter than Spark's casts, which also accept "NaN", "1d", ".5" and surrounding whitespace.
INTEGER_PATTERN = r"[+-]?+\d++"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.\d++)?+(?:[eE]{INTEGER_PATTERN})?+"


def is_integer(text: ColumnOrName) -> Column:
    """Return whether the entire string is an optional sign followed by digits."""
    return column(text).rlike(rf"\A{INTEGER_PATTERN}\z")


def is_number(text: ColumnOrName) -> Column:
    """Return whether the entire string is a decimal number with an optional exponent."""
    return column(text).rlike(rf"\A{NUMBER_PATTERN}\z")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if it is not a valid number."""
    text = column(text)
    return when((text != "") & is_number(text), text.cast("double"))


def nan_to_null(value: ColumnOrName) -> Column:
    """Return the value as a double, replacing NaN with null so that aggregates skip it."""
    return nanvl(column(value), lit(None))


def zero_if_missing(value: ColumnOrName) -> Column:
    """Return the value as a double, replacing null and NaN with 0."""
    return coalesce(nan_to_null(value), lit(0.0))
