"""Lookup joins that choose a join strategy from the lookup table's measured size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from casecast.functions.columns import ColumnOrName, column
from casecast.operators.reshape import rename_columns
from casecast.storage.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether a DataFrame with a flat schema is small enough to broadcast."""
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns))
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(column(name)), lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input data.

    Without the hint, Spark estimates from compressed file sizes and can broadcast many millions
    of rows. In a sort-merge join, adaptive query execution splits skewed partitions.
    """
    return rows.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialised table is small, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else never_broadcast(df)


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a derived table and choose its join strategy from its actual size.

    Otherwise Spark estimates an aggregate's size from its input, and shuffles the large side
    of the join before detecting that the aggregate is small.
    """
    return broadcast_if_small(checkpoint(rows))


def left_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Left join the lookup's non-key columns onto ``rows``, with nulls for unmatched rows.

    ``on`` maps the lookup's join keys to columns or expressions in ``rows``. The lookup must be
    unique on those keys.
    """
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    conditions = [col(key_aliases[name]) == column(value) for name, value in on.items()]
    return rows.join(rename_columns(lookup_df, key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


def align(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two DataFrames on ``keys``."""
    return left.join(right, list(keys), "full")
