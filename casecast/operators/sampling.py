"""Deterministic sampling and train/test splits by key and seed, independent of partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct

from casecast.functions.columns import column
from casecast.functions.hashing import (
    HASH_BITS,
    PORTABLE_HASH_BITS,
    portable_hash,
    seeded_hash,
    bernoulli_mask,
)
from casecast.operators.ranking import first_rows
from casecast.operators.reshape import with_materialized_column

TEST_FRACTION = 0.33
HOLDOUT_SEED = 42

# The exact split runs histogram passes until at most this many candidate rows remain to sort.
MAX_SORTED_ROWS = 100_000
_BITS_PER_PASS = 12


def sample_exact(
    rows: DataFrame, count: int, keys: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample ``count`` rows without replacement, numbered from 1 in the ``draw`` column."""
    order_by = [seeded_hash(keys, seed, "sample"), *map(column, keys)]
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return first_rows(rows, count, order_by).select(row_number.alias("draw"), "*")


def holdout_number(keys: Sequence[str]) -> Column:
    """Return the key hash that :func:`split_stable` uses to assign a row to train or test."""
    return portable_hash(keys, HOLDOUT_SEED)


def is_test_row(keys: Sequence[str], share: float = TEST_FRACTION) -> Column:
    """Return the predicate that :func:`split_stable` uses to flag test rows."""
    return holdout_number(keys) < math.ceil(share * 2**PORTABLE_HASH_BITS)


def split_stable(
    rows: DataFrame, keys: Sequence[str], share: float = TEST_FRACTION
) -> DataFrame:
    """Add an ``is_test`` flag that is stable across runs, tools and table growth."""
    return with_materialized_column(rows, "is_test", is_test_row(keys, share))


def split_by_chance(
    rows: DataFrame, keys: Sequence[str], seed: int = 0, share: float = TEST_FRACTION
) -> DataFrame:
    """Add ``is_test``, true with probability ``share``, without an extra pass over the data."""
    return rows.withColumn("is_test", bernoulli_mask(share, keys, seed, "split"))


def compute_test_size(total: int, share: float = TEST_FRACTION) -> int:
    """Return ``ceil(share * total)``, computed with exact arithmetic."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {share}")
    return math.ceil(Fraction(str(share)) * total)


def split_exact(
    rows: DataFrame, keys: Sequence[str], seed: int = 0, share: float = TEST_FRACTION
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(share * n)`` rows. Keys must be unique and non-null.

    The test set is the rows with the smallest seeded hashes. Histograms locate the cutoff row,
    which reduces the split to a predicate, so the input rows are never shuffled.
    """
    sort_keys = [seeded_hash(keys, seed, "split").alias("_draw"), *map(column, keys)]
    sort_keys_df = rows.select(*sort_keys)
    cutoff_row = _find_test_cutoff_row(sort_keys_df, share)
    if cutoff_row is None:
        return rows.withColumn("is_test", lit(False))
    upper_bound = struct(*map(lit, cutoff_row)).cast(sort_keys_df.schema)
    return rows.withColumn("is_test", struct(*sort_keys) <= upper_bound)


def _find_test_cutoff_row(candidates: DataFrame, share: float) -> Row | None:
    """Find the row at quantile ``share`` by radix selection on the leading bits of the hash."""
    rank = None
    for shift in range(HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket = shiftright("_draw", shift)
        histogram = sorted(candidates.groupBy(bucket).count().collect())
        if rank is None:
            rank = compute_test_size(
                sum(bucket_size for _, bucket_size in histogram), share
            )
        if rank == 0:
            return None
        for bucket_id, bucket_size in histogram:
            if rank <= bucket_size:
                break
            rank -= bucket_size
        candidates = candidates.filter(bucket == bucket_id)
        if bucket_size <= MAX_SORTED_ROWS:
            break
    return candidates.orderBy(*map(column, candidates.columns)).offset(rank - 1).first()


def filter_train_rows(rows: DataFrame) -> DataFrame:
    """Return the training rows of a split."""
    return rows.filter(~col("is_test"))


def filter_test_rows(rows: DataFrame) -> DataFrame:
    """Return the test rows of a split."""
    return rows.filter(col("is_test"))
