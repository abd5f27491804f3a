"""Label and one-hot encoding. A label is a value's 0-based index in its vocabulary."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, broadcast, concat, lit, struct

from casecast.functions.columns import ColumnOrName, column, columns_except
from casecast.functions.times import key_of_day
from casecast.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    left_lookup,
    never_broadcast,
)
from casecast.operators.ranking import with_row_number
from casecast.sources.tables import create_literal_df

# Vocabularies up to this size are sorted on the driver; larger ones use a distributed sort.
MAX_LISTED_VALUES = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """A ``value, label`` lookup table with a join hint, and its row count."""

    table: DataFrame
    size: int
    listed: tuple | None = None

    @classmethod
    def of(cls, spark: SparkSession, values: Sequence, data_type: str) -> "Vocabulary":
        """Build a vocabulary from ``values``, preserving their order."""
        pairs = [(value, label) for label, value in enumerate(values)]
        lookup_df = create_literal_df(spark, pairs, f"value {data_type}, label bigint")
        text_bytes = sum(
            len(value.encode()) for value in values if isinstance(value, str)
        )
        is_small = (
            len(values) <= MAX_LISTED_VALUES and text_bytes <= BROADCAST_LIMIT_BYTES
        )
        hinted_df = broadcast(lookup_df) if is_small else never_broadcast(lookup_df)
        return cls(hinted_df, len(values), tuple(values))

    @classmethod
    def from_table(cls, ranked_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary of any size from the materialised result of :func:`rank_values`."""
        return cls(broadcast_if_small(ranked_df), ranked_df.count())

    @cached_property
    def values(self) -> tuple:
        """The values in label order, for models and schemas that need one entry per value.

        Encoding and decoding never collect the values to the driver.
        """
        if self.listed is not None:
            return self.listed
        return tuple(self.table.toArrow().sort_by("label")["value"].to_pylist())

    def encode(self, df: DataFrame, value: ColumnOrName, name: str) -> DataFrame:
        """Add each value's label as column ``name``; null for a null or unseen value."""
        return left_lookup(df, self.table.toDF("_value", name), {"_value": value})

    def decode(self, df: DataFrame, label: ColumnOrName, name: str) -> DataFrame:
        """Add each label's original value as column ``name``."""
        return left_lookup(df, self.table.toDF(name, "_label"), {"_label": label})


def rank_values(df: DataFrame, name: str) -> DataFrame:
    """Rank a column's distinct non-null values in ascending order, at any cardinality."""
    distinct_df = (
        df.select(column(name).alias("value"))
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    return with_row_number(distinct_df, ["value"], "label")


def fit_vocabularies(df: DataFrame, names: Sequence[str]) -> list[Vocabulary]:
    """Fit a sorted vocabulary for each named column. Strings sort by code point.

    Small vocabularies are computed together in one pass. Any that exceeds ``MAX_LISTED_VALUES``
    is ranked with a distributed sort instead.
    """
    columns = [column(name) for name in names]
    distinct_df = df.groupingSets([[col] for col in columns], *columns).agg(
        F.count("*")
    )
    max_rows = MAX_LISTED_VALUES + len(names)
    rows = distinct_df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        dtypes = dict(df.dtypes)
        return [
            Vocabulary.of(
                df.sparkSession,
                _sort_non_null(row[index] for row in rows),
                dtypes[name],
            )
            for index, name in enumerate(names)
        ]
    if len(names) == 1:
        return [Vocabulary.from_table(rank_values(df, names[0]))]
    return [fit_vocabularies(df, [name])[0] for name in names]


def _sort_non_null(values: Iterable) -> list:
    """Sort the non-null values with NaN last, matching Spark's ordering."""
    non_null = (value for value in values if value is not None)
    return sorted(non_null, key=lambda value: (value != value, value))


def indicator_name(prefix: str, value: Any) -> str:
    """Return ``<prefix>_<value>``, formatting dates as ``yyyyMMdd``."""
    suffix = key_of_day(value) if type(value) is date else value
    return f"{prefix}_{suffix}"


def deduplicate_names(wanted: Sequence[str]) -> list[str]:
    """Make names unique by appending ``_2``, ``_3``, etc. to case-insensitive duplicates."""
    reserved = {name.casefold() for name in wanted}
    assigned = {}
    for name in wanted:
        if name.casefold() in assigned:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in reserved
            )
            reserved.add(name.casefold())
        assigned[name.casefold()] = name
    return list(assigned.values())


def one_hot_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace each named column with one 0/1 column per value. Nulls encode as all zeros.

    No category is dropped. Spark column names are case-insensitive, so they go through
    :func:`deduplicate_names`. The exact name is kept in each column's ``indicator`` metadata,
    which is preserved in Parquet. For thousands of values :func:`one_hot_vector` is much cheaper.
    """
    other_cols = columns_except(df, *names)
    flags = [
        (indicator_name(name, value), column(name).eqNullSafe(value).cast("int"))
        for name, vocabulary in zip(names, fit_vocabularies(df, names))
        for value in vocabulary.values
    ]
    aliases = deduplicate_names([*other_cols, *(indicator for indicator, _ in flags)])[
        len(other_cols) :
    ]
    indicators = (
        flag.alias(name, metadata={"indicator": indicator})
        for name, (indicator, flag) in zip(aliases, flags)
    )
    return df.select(*map(column, other_cols), *indicators)


def one_hot_vector(positions: Sequence[str], size: int) -> Column:
    """Build a sparse vector of length ``size`` with ones at the non-null ``positions``.

    Positions must be in ascending order. The struct matches Spark ML's vector storage layout,
    so it can be read back from Parquet as ``VectorUDT``.
    """
    position_cols = map(column, positions)
    indices = concat(
        *(array_repeat(col, col.isNotNull().cast("int")) for col in position_cols)
    )
    return struct(
        lit(0).cast("tinyint").alias("type"),
        lit(size).alias("size"),
        indices.cast("array<int>").alias("indices"),
        array_repeat(lit(1.0), F.size(indices)).alias("values"),
    )
