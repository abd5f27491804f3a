"""Deduplication and upserts that keep the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from casecast.functions.columns import column, columns_except
from casecast.operators.joins import align, fits_broadcast, left_lookup

# Size, in 64-bit words, of the bitmap filter used when the changed keys are too large to broadcast.
BITMAP_WORDS = 2**20


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``precedence``. Nulls rank lowest.

    Partial aggregation reduces hot keys within each task before the shuffle.
    """
    values = struct(*map(column, columns_except(df, *keys)))
    latest = max_by(values, struct(*map(column, precedence))).alias("_winner")
    return (
        df.groupBy(*map(column, keys))
        .agg(latest)
        .select(*map(column, keys), "_winner.*")
    )


def upsert(
    current_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Upsert materialised changes into a table. Both must have unique, non-null keys.

    If the changed keys are small enough to broadcast, unchanged rows skip the shuffle. Otherwise,
    only rows that a hash bitmap of the changed keys rules out skip it.
    """
    return upsert_with_previous(current_df, changes_df, keys, precedence).drop(
        "previous"
    )


def upsert_with_previous(
    current_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Merge as in :func:`upsert`, returning the columns of ``changes_df`` plus ``previous``.

    The ``previous`` struct holds the key's values before the upsert, and is null for inserts.
    """
    unchanged_df, candidates_df = _split_by_changed_keys(
        current_df, changes_df.select(*map(column, keys))
    )
    previous = struct(*map(column, columns_except(current_df, *keys))).alias("previous")
    merged_df = _merge_with_previous(candidates_df, changes_df, keys, precedence)
    return merged_df.unionByName(
        unchanged_df.select(*map(column, changes_df.columns), previous)
    )


def _split_by_changed_keys(
    current_df: DataFrame, changed_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definitely unchanged and possibly changed, without shuffling either."""
    keys = changed_keys_df.columns
    if fits_broadcast(changed_keys_df):
        broadcast_df = broadcast(changed_keys_df)
        return current_df.join(broadcast_df, keys, "left_anti"), current_df.join(
            broadcast_df, keys, "left_semi"
        )
    # Hashes depend on the data type, so cast the keys on both sides to the wider type.
    key_schema = current_df.select(*map(column, keys)).union(changed_keys_df).schema
    key_hash = xxhash64(
        *(column(field.name).cast(field.dataType) for field in key_schema)
    )
    word_index = shiftrightunsigned(key_hash, 6) % BITMAP_WORDS
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = changed_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = left_lookup(current_df, broadcast(bitmap_df), {"_word": word_index})
    is_unchanged = coalesce(col("_bits").bitwiseAND(bit_mask), lit(0)) == 0
    return joined_df.filter(is_unchanged).drop("_bits"), joined_df.filter(
        ~is_unchanged
    ).drop("_bits")


def _merge_with_previous(
    current_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    def pack_values(df: DataFrame, name: str) -> DataFrame:
        values = struct(*map(column, columns_except(df, *keys)))
        return df.select(*map(column, keys), values.alias(name))

    joined_df = align(
        pack_values(current_df, "previous"), pack_values(changes_df, "_change"), keys
    )
    previous = col("previous")
    change = col("_change")
    old_rank, new_rank = (
        struct(*(record[name].alias(name) for name in precedence))
        for record in (previous, change)
    )
    should_replace = previous.isNull() | (change.isNotNull() & (new_rank > old_rank))
    merged_cols = [
        when(col("_replaces"), change[name]).otherwise(previous[name]).alias(name)
        for name in columns_except(changes_df, *keys)
    ]
    return joined_df.withColumn("_replaces", should_replace).select(
        *map(column, keys), *merged_cols, previous
    )
