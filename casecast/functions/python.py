"""Apply Python functions to columns using Arrow UDFs."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casecast.functions.columns import ColumnOrName, column


def apply_to_batches(
    func: Callable[..., pa.Array], return_type: DataType | str, *cols: Column
) -> Column:
    """Apply ``func`` to each batch, passing one Arrow array per input column."""

    @arrow_udf(return_type)
    def batch_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield func(*batch) if isinstance(batch, tuple) else func(batch)

    return batch_udf(*cols)


def apply_elementwise(
    values: ColumnOrName, func: Callable[[Any], Any], return_type: DataType | str
) -> Column:
    """Apply ``func`` to each non-null value, leaving nulls unchanged.

    ``func`` must be pure: for non-nested types it is called once per distinct value in a batch.
    """
    if isinstance(return_type, str):
        return_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(return_type)

    def map_values(array: pa.Array) -> pa.Array:
        results = [
            None if value is None else func(value) for value in array.to_pylist()
        ]
        return pa.array(results, arrow_type)

    def map_distinct_values(batch: pa.Array) -> pa.Array:
        if pa.types.is_nested(batch.type):
            return map_values(batch)
        encoded = batch.dictionary_encode()
        return map_values(encoded.dictionary).take(encoded.indices)

    return apply_to_batches(map_distinct_values, return_type, column(values))
