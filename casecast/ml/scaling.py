"""Compute means and population standard deviations, and use them to standardise columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from casecast.functions import aggregates
from casecast.functions.columns import column, item_at
from casecast.ml.network import InputSpec, Scaler
from casecast.operators.reshape import melt_by_index
from casecast.sources.tables import create_literal_df

# Group ID assigned to every row when the data is not grouped.
DEFAULT_GROUP = 0


@dataclass
class SummaryStatistics:
    """Column statistics used to build scalers."""

    n_rows: int = 0
    figures: dict[str, tuple[float, float]] = field(default_factory=dict)
    varying: set[str] = field(default_factory=set)
    indicator_ones: dict[int, int] = field(default_factory=dict)

    def mean_and_scale(self, name: str) -> tuple[float, float]:
        """Return a column's mean and scale, or the identity scaling (0, 1) if it has no values."""
        return self.figures.get(name, (0.0, 1.0))

    def scaler(self, inputs: InputSpec) -> Scaler:
        """Build a scaler for ``inputs``. Indicator statistics come from the fraction of ones."""
        stats = [self.mean_and_scale(name) for name in inputs.numeric]
        for position in range(len(inputs.indicators)):
            fraction = self.indicator_ones.get(position, 0) / max(self.n_rows, 1)
            stats.append((fraction, math.sqrt(fraction * (1 - fraction)) or 1.0))
        means, scales = np.array(stats).T.copy()
        return Scaler(inputs, means, scales)


def scaling_statistics(
    df: DataFrame, names: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute ``n_train``, ``mean``, ``scale`` and ``is_constant`` per feature in one aggregation.

    The scale is the population standard deviation, or 1 for a constant column. Also supports
    streaming DataFrames.
    """
    return (
        melt_by_index(df, group_cols, "feature", "value", names)
        .withColumn("value", col("value").cast("double"))
        .groupBy(*group_cols, "feature")
        .agg(
            F.count("*").alias("n_train"),
            aggregates.mean("value").alias("mean"),
            aggregates.scale("value").alias("scale"),
            aggregates.is_constant("value").alias("is_constant"),
        )
        .withColumn("feature", item_at(names, "feature"))
    )


def scaler_table(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ungrouped :func:`scaling_statistics` with a row per feature, even for empty input."""
    features_df = create_literal_df(stats_df.sparkSession, zip(names), "feature string")
    return features_df.join(stats_df.drop("is_constant"), "feature", "left").fillna(
        0, ["n_train"]
    )


def summarise_groups(
    df: DataFrame,
    group: Column,
    numeric_cols: Sequence[str],
    position_cols: Sequence[str] = (),
) -> dict[int, SummaryStatistics]:
    """Collect statistics for each non-empty group. The number of groups must be bounded."""
    df, summaries = df.withColumn("_group", group), {}
    for row in scaling_statistics(df, numeric_cols, "_group").collect():
        summary = summaries.setdefault(row["_group"], SummaryStatistics(row.n_train))
        if row.mean is not None:
            summary.figures[row.feature] = (row.mean, row.scale)
            if not row.is_constant:
                summary.varying.add(row.feature)
    if position_cols:
        active_df = df.select(
            "_group", explode(array(*position_cols)).alias("position")
        )
        for group_id, position, count in (
            active_df.groupBy("_group", "position").count().collect()
        ):
            summaries[group_id].indicator_ones[position] = count
    return summaries


def summarise(
    df: DataFrame, numeric_cols: Sequence[str], position_cols: Sequence[str] = ()
) -> SummaryStatistics:
    """Compute summary statistics over all rows."""
    return summarise_groups(df, lit(DEFAULT_GROUP), numeric_cols, position_cols).get(
        DEFAULT_GROUP, SummaryStatistics()
    )


def standardise(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the scaler's numeric columns with their standardised values."""
    stats = zip(scaler.inputs.numeric, scaler.means.tolist(), scaler.scales.tolist())
    return df.withColumns(
        {name: (column(name) - mean) / scale for name, mean, scale in stats}
    )
