"""Correlation matrices and closed-form ridge regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from casecast.functions.columns import column, quote_identifier
from casecast.ml.network import InputSpec
from casecast.ml.scaling import SummaryStatistics, standardise, summarise


@dataclass(frozen=True, eq=False)
class Correlations:
    """Pearson correlation matrix. Entries for constant columns are 0, even on the diagonal."""

    names: tuple[str, ...]
    summary: SummaryStatistics
    matrix: np.ndarray

    def between(self, left: str, right: str) -> float | None:
        """Return the correlation between two columns, or None if either is constant."""
        i = self.names.index(left)
        j = self.names.index(right)
        return (
            float(self.matrix[i, j])
            if self.matrix[i, i] and self.matrix[j, j]
            else None
        )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute Pearson correlations between columns that have no missing values.

    Takes two passes: one for the scaling statistics and one to sum the standardised products.
    """
    columns = tuple(columns)
    summary = summarise(df, columns)
    varying_indices = [
        index for index, name in enumerate(columns) if name in summary.varying
    ]
    matrix = np.zeros((len(columns), len(columns)))
    matrix[varying_indices, varying_indices] = 1
    if pairs := list(combinations(varying_indices, 2)):
        products = [
            expr(
                f"sum({quote_identifier(columns[i])} * {quote_identifier(columns[j])})"
            )
            for i, j in pairs
        ]
        totals = (
            standardise(df, summary.scaler(InputSpec(columns))).agg(*products).first()
        )
        for (i, j), total in zip(pairs, totals):
            matrix[i, j] = matrix[j, i] = np.clip(total / summary.n_rows, -1, 1)
    return Correlations(columns, summary, matrix)


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one coefficient per standardised feature."""

    summary: SummaryStatistics
    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Build the prediction expression over unscaled feature columns."""
        total = lit(self.intercept)
        for name, coefficient in self.coefficients.items():
            mean, scale = self.summary.mean_and_scale(name)
            total += (column(name) - mean) * (coefficient / scale)
        return total


def fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, penalty: float = 0.0001
) -> LinearModel:
    """Fit a ridge regression, minimising MSE plus ``penalty`` times the squared coefficients.

    Spark aggregates the rows into the normal equations, one per feature, which are solved exactly.
    """
    correlations = compute_correlations(df, [*features, target])
    target_mean, target_scale = correlations.summary.mean_and_scale(target)
    gram = correlations.matrix[:-1, :-1] + penalty * np.eye(len(features))
    solution = np.linalg.solve(gram, correlations.matrix[:-1, -1] * target_scale)
    return LinearModel(
        correlations.summary, target_mean, dict(zip(features, solution.tolist()))
    )
