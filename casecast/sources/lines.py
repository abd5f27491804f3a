"""Read text exports as numbered lines, from a directory or a table with one row per file.

Both sources produce the columns ``file_id``, ``file_name``, ``header`` (the file's first line),
``line_no`` (1-based, counting the header and empty lines) and ``line_text``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
    xxhash64,
)

from casecast.functions.fields import split_fields
from casecast.operators.joins import materialise_lookup, left_lookup
from casecast.operators.layout import ensure_min_partitions
from casecast.operators.reshape import with_materialized_column
from casecast.storage.workspace import checkpoint

# A directory, file or URI, or a DataFrame with ``file_id``, ``file_name`` and ``file_text``.
Exports = str | DataFrame

LINE_KEY = ("file_id", "line_no")

LARGE_FILE_BYTES = 8 * 2**20
_LINES_PER_CHUNK = 256


def read_lines(spark: SparkSession, exports: Exports) -> DataFrame:
    """Read the lines of all files recursively, stripping LF and CRLF line endings."""
    if isinstance(exports, DataFrame):
        return _read_lines_from_table(exports)
    return _read_lines_from_paths(spark, [str(exports)])


def read_listed_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read the given files like :func:`read_lines`, without glob expansion."""
    return _read_lines_from_paths(spark, escape_glob_paths(files))


def escape_glob_paths(files: Sequence[str]) -> list[str]:
    """Escape glob characters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in files]


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter((col("line_no") > 1) & (col("line_text") != ""))


def with_fields(lines: DataFrame, separator: str) -> DataFrame:
    """Split each line into a ``fields`` array column."""
    return with_materialized_column(
        lines, "fields", split_fields("line_text", separator)
    )


def file_identity_columns(uri_col: str) -> tuple[Column, Column]:
    """Derive ``file_id`` and ``file_name`` from a file URI column."""
    escaped_name = replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    return xxhash64(uri_col).alias("file_id"), url_decode(escaped_name).alias(
        "file_name"
    )


def _read_lines_from_table(files: DataFrame) -> DataFrame:
    """Split files into lines, forcing a shuffle only for large files to avoid straggler tasks."""
    partition_keys = ("file_id", floor(col("line_no") / _LINES_PER_CHUNK))
    is_large = octet_length("file_text") > LARGE_FILE_BYTES
    small_file_lines = ensure_min_partitions(
        _split_into_lines(files.filter(~is_large)), *partition_keys
    )
    return small_file_lines.union(
        _split_into_lines(files.filter(is_large)).repartition(*partition_keys)
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    line_array = split(replace("file_text", lit("\r\n"), lit("\n")), "\n")
    numbered_lines = posexplode("texts").alias("line_no", "line_text")
    return (
        files.withColumn("texts", line_array)
        .withColumn("header", get("texts", 0))
        .select("file_id", "file_name", "header", numbered_lines)
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
    )


def _read_lines_from_paths(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read files by input split, so that a large file is processed by many tasks in parallel.

    A line's number is its position in its split plus the line counts of the file's earlier splits.
    The lines are checkpointed first, because a second scan might produce different splits.
    """
    lines = checkpoint(
        spark.read.text(uris, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("path").orderBy("split")
    split_offsets = (
        lines.groupBy("path", "split")
        .agg(
            count("*").alias("size"),
            F.min(struct("serial", "line_text")).alias("first"),
        )
        .select(
            "path",
            "split",
            first("first.line_text").over(cumulative_window).alias("header"),
            (
                F.sum("size").over(cumulative_window)
                - col("size")
                - col("first.serial")
            ).alias("shift"),
        )
    )
    return left_lookup(
        lines, materialise_lookup(split_offsets), {"path": "path", "split": "split"}
    ).select(
        *file_identity_columns("path"),
        "header",
        (col("serial") + col("shift") + 1).alias("line_no"),
        "line_text",
    )
