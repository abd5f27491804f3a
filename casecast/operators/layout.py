"""Repartitioning helpers. Row contents are never modified."""

import logging

from pyspark.sql import DataFrame

from casecast.functions.columns import ColumnOrName, column

log = logging.getLogger(__name__)


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions. This triggers any shuffles in the query plan."""
    return df.rdd.getNumPartitions()


def multiply_partitions(df: DataFrame, factor: int, *keys: ColumnOrName) -> DataFrame:
    """Repartition into ``factor`` times as many partitions to reduce partition size.

    Hash partitioning on unique ``keys`` avoids the sort that Spark needs to make round-robin
    partitioning deterministic.
    """
    current_count = partition_count(df)
    target_count = max(current_count, 1) * factor
    log.info("partitions: %d before, %d after", current_count, target_count)
    return df.repartition(target_count, *map(column, keys))


def ensure_min_partitions(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition a scan with too few partitions before costly work; leave large scans as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * partition_count(df) > parallelism:
        return df
    return df.repartition(parallelism, *map(column, keys))
