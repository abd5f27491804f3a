"""Test helpers for comparing results and inspecting query plans."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from casecast.statements import statement


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def run_named_statement(data_dir, name) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(data_dir, statement(name))


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to tuples, sorted by non-float values first."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, with floats within a relative or absolute tolerance."""

    def values_match(left, right):
        if not (isinstance(left, float) and isinstance(right, float)):
            return type(left) is type(right) and left == right
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )

    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def r2(actual, prediction) -> float:
    actual = np.asarray(actual, float)
    prediction = np.asarray(prediction, float)
    return float(
        1 - ((actual - prediction) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_export_files(data_dir, table_name, parent_dir):
    """Write each row's ``file_text`` to its ``file_name`` and return the output directory URI."""
    output_dir = parent_dir / table_name
    output_dir.mkdir()
    for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist():
        (output_dir / row["file_name"]).write_bytes(row["file_text"].encode())
    return output_dir.as_uri()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily set Spark configs. On exit they revert to their defaults, not prior values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
