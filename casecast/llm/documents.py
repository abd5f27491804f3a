"""Shared helpers for operators on document DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from casecast.operators.joins import broadcast_if_small


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it no longer collides with an existing column."""
    existing_cols = {name.lower() for name in df.columns}
    while candidate.lower() in existing_cols:
        candidate = f"_{candidate}"
    return candidate


def filter_by_lookup(
    documents: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against a materialised lookup table.

    ``on`` maps lookup column names to expressions on the documents. The join is null-safe.
    """
    aliases = {name: unique_column_name(documents, f"listed_{name}") for name in on}
    keys_df = broadcast_if_small(
        lookup_df.select(*(col(name).alias(aliases[name]) for name in on))
    )
    return documents.join(
        keys_df, [col(aliases[name]).eqNullSafe(on[name]) for name in on], how
    )
