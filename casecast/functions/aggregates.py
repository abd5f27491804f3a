"""Aggregates that are exact for constant columns, avoiding floating-point summation error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from casecast.functions.columns import ColumnOrName, column


def is_constant(value: ColumnOrName) -> Column:
    """Return whether all non-null values are equal, or null if there are none."""
    value = column(value)
    return F.min(value) == F.max(value)


def mean(value: ColumnOrName) -> Column:
    """Return the mean, which is exact for a constant column."""
    value = column(value)
    return when(is_constant(value), F.min(value)).otherwise(avg(value))


def variance(value: ColumnOrName) -> Column:
    """Return the population variance, which is exactly 0 for a constant column."""
    value = column(value)
    return when(is_constant(value), 0.0).otherwise(var_pop(value))


def scale(value: ColumnOrName) -> Column:
    """Return the standardisation divisor: the population standard deviation, or 1 if constant."""
    value = column(value)
    return when(is_constant(value), 1.0).otherwise(stddev_pop(value))


def centered_sum_of_squares(value: ColumnOrName) -> Column:
    """Compute the sum of squared deviations from the mean in one numerically stable pass."""
    value = column(value)
    return variance(value) * count(value)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either side is constant."""
    both_not_null = column(left).isNotNull() & column(right).isNotNull()
    left = when(both_not_null, column(left))
    right = when(both_not_null, column(right))
    stddev_product = sqrt(variance(left)) * sqrt(variance(right))
    corr = covar_pop(left, right) / stddev_product
    return when(stddev_product > 0, greatest(lit(-1.0), least(lit(1.0), corr)))


def last_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the last non-null value by ``order_by``, breaking ties by the largest value."""
    value = column(value)
    sort_key = struct(*map(column, order_by), value.alias("_value"))
    return F.max(when(value.isNotNull(), sort_key))["_value"]
