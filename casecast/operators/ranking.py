"""Sorting and ranking without moving all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from casecast.functions.columns import ColumnOrName, column
from casecast.operators.joins import left_lookup
from casecast.sources.tables import create_literal_df
from casecast.storage.workspace import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers from ``start``. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Only one summary row per partition is collected.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = checkpoint(df.orderBy(*map(column, order_by)).withColumns(id_cols))
    stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in stats), initial=start)
    offsets = [
        (partition_id, first - min_id)
        for (partition_id, _, min_id), first in zip(stats, starts)
    ]
    offsets_df = broadcast(
        create_literal_df(df.sparkSession, offsets, "range int, _shift bigint")
    )
    return (
        left_lookup(sorted_df, offsets_df, {"range": "_range"})
        .withColumn(name, col("_serial") + col("_shift"))
        .drop(*id_cols, "_shift")
    )


def first_rows(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``. Each task emits only its local top ``n``."""
    return df.orderBy(*map(column, order_by)).limit(n)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in column ``name``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(*map(column, order_by))
    return df.withColumn(name, row_number().over(window)).filter(column(name) <= n)
