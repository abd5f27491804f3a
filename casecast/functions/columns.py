"""Helpers for building columns from lists and from data-derived names such as ``st. orvane``."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(source: ColumnOrName) -> Column:
    """Resolve a column by literal name (dots are not field access); return a Column unchanged."""
    return expr(quote_identifier(source)) if isinstance(source, str) else source


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def item_at(items: Sequence, index: ColumnOrName) -> Column:
    """Look up each row's 0-based ``index`` in a short Python list."""
    return get(lit(list(items)), column(index))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` on missing columns, which Spark's ``drop`` and rename silently ignore."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"the input lacks the columns {missing_cols}")


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return all column names except the given ones, in schema order."""
    return [name for name in df.columns if name not in names]
