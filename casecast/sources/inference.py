"""Schema inference based on per-column counts of empty, integer, decimal and text values."""

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from casecast.functions.numbers import is_integer, is_number


@dataclass(frozen=True)
class ValueCounts:
    """Counts of a column's empty, integer, other numeric and text values."""

    n_empty: int = 0
    n_integer: int = 0
    n_decimal: int = 0
    n_text: int = 0

    @property
    def total(self) -> int:
        """The total number of values."""
        return sum(astuple(self))

    def narrowest_type(self) -> str:
        """Return the narrowest type that fits every value, or ``double`` if all are empty."""
        if self.n_text:
            return "string"
        return "bigint" if self.n_integer and not self.n_decimal else "double"


@dataclass(frozen=True)
class InferredColumn:
    """A column's inferred type and its value counts over all rows, not just the sample."""

    name: str
    data_type: str
    overridden: bool
    counts: ValueCounts

    @property
    def misfits(self) -> int:
        """The number of values that are incompatible with the inferred type."""
        n_text = self.counts.n_text
        n_decimal = self.counts.n_decimal
        return {"string": 0, "double": n_text, "bigint": n_text + n_decimal}[
            self.data_type
        ]


def infer_columns(
    records: DataFrame,
    names: Sequence[str],
    text_columns: Collection[str] = (),
    in_sample: Column | None = None,
    check_range: bool = False,
) -> list[InferredColumn]:
    """Infer a type for each position in the string array ``fields``, in a single pass.

    Types are inferred from the records that match ``in_sample`` (all records by default).
    ``text_columns`` are always typed as strings. With ``check_range``, an integer that overflows
    ``bigint`` counts as text, since only a string preserves all its digits.
    """
    value = col("value")
    overflows = lit(check_range) & value.try_cast("bigint").isNull()
    kind = (
        when(value.isNull() | (value == ""), "n_empty")
        .when(is_integer(value), when(overflows, "n_text").otherwise("n_integer"))
        .when(is_number(value), "n_decimal")
        .otherwise("n_text")
    )
    type_counts = (
        records.select(
            "fields", (lit(True) if in_sample is None else in_sample).alias("sampled")
        )
        .select("sampled", posexplode("fields").alias("place", "value"))
        .groupBy("place", kind.alias("kind"))
        .agg(count("*").alias("in_all"), count_if("sampled").alias("in_sample"))
        .collect()
    )
    columns = []
    for index, name in enumerate(names):
        column_counts = [row for row in type_counts if row.place == index]
        sample_counts = ValueCounts(
            **{row.kind: row.in_sample for row in column_counts}
        )
        total_counts = ValueCounts(**{row.kind: row.in_all for row in column_counts})
        overridden = name in text_columns
        data_type = "string" if overridden else sample_counts.narrowest_type()
        columns.append(InferredColumn(name, data_type, overridden, total_counts))
    return columns
