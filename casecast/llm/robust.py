"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

A group's estimate is the mean and covariance of the fixed-size subset of its rows whose covariance
has the smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999)
starting from the coordinate-wise median: select the rows nearest to the estimate, then refit.

A step never sorts or collects a group's rows. Tasks aggregate moments by group and narrow distance
bin, and a window function over a group's few hundred bins selects the nearest ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    posexplode,
    rint,
)

from casecast.operators.joins import fits_broadcast, never_broadcast
from casecast.storage.workspace import checkpoint

_BINS_PER_LOG_UNIT = 64
_BINS_PER_DEVIATION = 8
_LOG_DETERMINANT_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame,
    noise_stds: Sequence[float],
    support: float = 0.6,
    min_rows: int = 50,
    max_steps: int = 20,
) -> DataFrame:
    """Fit location and scatter for each ``group`` of at least ``min_rows`` points ``x0, x1, ...``.

    ``noise_stds`` holds one standard deviation per coordinate. Their squares are added to the
    diagonal of every covariance, which keeps it non-singular when most rows are identical. The
    checkpointed result has the columns ``group``, ``size``, ``m<i>`` (the mean) and ``l<i>_<j>``
    (the covariance's Cholesky factor), and carries a broadcast hint if it is small enough.
    """
    axes = range(len(noise_stds))
    factors = {
        f"l{i}_{j}": lit(float(noise_stds[i] * (i == j)))
        for i, j in _lower_triangle(axes)
    }
    initial_estimates = (
        _approximate_medians(points, noise_stds)
        .filter(col("size") >= min_rows)
        .withColumns(factors)
    )
    estimates = checkpoint(
        initial_estimates.withColumn("log_determinant", lit(math.inf))
    )
    with_join_hint = broadcast if fits_broadcast(estimates) else never_broadcast
    for _ in range(max_steps):
        moments = _trimmed_moments(
            points.join(with_join_hint(estimates), "group"), axes, support
        )
        estimates = checkpoint(_factorise_covariance(moments, noise_stds, support))
        improvement = col("previous") - col("log_determinant")
        if estimates.filter(improvement > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            break
    return with_join_hint(estimates.drop("previous", "log_determinant"))


def with_squared_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add ``squared_distance`` (Mahalanobis) to rows that hold a point and an estimate."""
    whitened = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
        for i in range(dimensions)
    ]
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(dimensions))
    distances_df = df.selectExpr("*", *whitened).withColumn(
        "squared_distance", expr(sum_of_squares)
    )
    return distances_df.drop(*(f"z{i}" for i in range(dimensions)))


def _lower_triangle(axes: range) -> list[tuple[int, int]]:
    return [(i, j) for i in axes for j in range(i + 1)]


def _approximate_medians(points: DataFrame, noise_stds: Sequence[float]) -> DataFrame:
    """Compute each group's ``size`` and medians ``m<i>``, accurate to a fraction of ``noise_stds``.

    The medians come from histograms, whose bins spread a large group over many tasks and don't
    depend on the input partitioning.
    """
    bin_widths = [std / _BINS_PER_DEVIATION for std in noise_stds]
    rounded = (rint(col(f"x{i}") / width) * width for i, width in enumerate(bin_widths))
    binned_df = points.select(
        "group", posexplode(array(*rounded)).alias("axis", "value")
    )
    axis_window = Window.partitionBy("group", "axis")
    row_count = F.sum("count")
    upper_halves = (
        binned_df.groupBy("group", "axis", "value")
        .count()
        .withColumns(
            {
                "size": row_count.over(axis_window),
                "reached": row_count.over(axis_window.orderBy("value")),
            }
        )
        .filter("2 * reached >= size")
    )
    medians = (
        expr(f"min(value) FILTER (WHERE axis = {i}) AS m{i}")
        for i in range(len(noise_stds))
    )
    return upper_halves.groupBy("group", "size").agg(*medians)


def _trimmed_moments(df: DataFrame, axes: range, support: float) -> DataFrame:
    """Compute first and second raw moments over the nearest ``support`` fraction of each group."""
    terms = {f"m{i}": f"x{i}" for i in axes}
    terms |= {f"p{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle(axes)}
    distance_bin = floor(
        log(col("squared_distance") + 1e-3) * _BINS_PER_LOG_UNIT
    ).alias("ring")
    bin_totals = (
        with_squared_distance(df, len(axes))
        .groupBy(
            "group", "size", col("log_determinant").alias("previous"), distance_bin
        )
        .agg(
            count("*").alias("rows"), *(expr(f"sum({terms[n]}) AS {n}") for n in terms)
        )
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("group").orderBy("ring")
    ) - col("rows")
    support_size = col("size") * support
    weight: Column = (
        least((support_size - preceding_rows) / col("rows"), lit(1.0)) / support_size
    )
    nearest_bins = bin_totals.withColumn("weight", weight).filter("weight > 0")
    means = (expr(f"sum(weight * {name}) AS {name}") for name in terms)
    return nearest_bins.groupBy("group", "size", "previous").agg(*means)


def _factorise_covariance(
    moments: DataFrame, noise_stds: Sequence[float], support: float
) -> DataFrame:
    axes = range(len(noise_stds))
    # Consistency correction: trimming a normal sample shrinks its covariance by this factor.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, len(axes)), len(axes) + 2
    )
    factors = {}
    for i, j in _lower_triangle(axes):
        residual = f"{consistency}D * (p{i}_{j} - m{i} * m{j})"
        residual += "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        diagonal_expr = f"sqrt({residual} + {noise_stds[i] ** 2}D)"
        factors[f"l{i}_{j}"] = diagonal_expr if i == j else f"({residual}) / l{j}_{j}"
    cholesky_df = moments.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in factors.items())
    )
    log_determinant = (
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in axes)}) AS log_determinant"
    )
    means = (f"m{i}" for i in axes)
    return cholesky_df.selectExpr(
        "group", "size", "previous", *means, *factors, log_determinant
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at a positive value, using its power series."""
    shape, half_value = dof / 2, value / 2
    exponents = (shape + term for term in range(int(value) + 100))
    return sum(
        math.exp(k * math.log(half_value) - half_value - math.lgamma(k + 1))
        for k in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
