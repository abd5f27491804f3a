"""Parallel reads of large delimited files whose quoted fields may contain line breaks.

Spark reads such a file in a single task, because a split cannot tell whether it starts inside
quotes. This module tracks each split's quote state for both cases, then resolves the actual state
from the preceding splits.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    from_csv,
    getbit,
    inline,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from casecast.operators.joins import materialise_lookup, left_lookup
from casecast.operators.layout import partition_count
from casecast.sources.lines import escape_glob_paths
from casecast.storage.workspace import materialize_to_parquet, get_max_partition_bytes

_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)
_HEAD_BYTES = 2**20

_SPLIT_KEY = ("task", "path", "split")

# The quote-state transition of a sequence of lines is encoded in two bits: whether it ends inside
# quotes when it starts outside them (bit 0), and when it starts inside them (bit 1).
_QUOTE_STATE_UNCHANGED = 0b10


def read_multi_line(
    spark: SparkSession, uri: str, options: Mapping[str, str]
) -> DataFrame:
    """Read CSV like Spark's ``multiLine`` mode, but process the splits of large files in parallel.

    ``options`` must include ``sep``. Files must have a header and escape quotes by doubling them.
    All columns are strings. A compressed file is still read by a single task.
    """
    native_df = spark.read.options(**options).csv(uri, multiLine=True)
    files_df = spark.read.options(**options).format("binaryFile").load(uri)
    max_bytes = get_max_partition_bytes(spark)
    unsplit_files = []
    files_by_ending = defaultdict(set)
    for file, size in files_df.select("_metadata.file_path", "length").collect():
        if size <= max_bytes or file.lower().endswith(_COMPRESSED_EXTENSIONS):
            unsplit_files.append(file)
        else:
            files_by_ending[_detect_line_ending(spark, file)].add(file)
    if not files_by_ending:
        return native_df
    dfs = (
        [_read_files(spark, unsplit_files, native_df.schema, options, multi_line=True)]
        if unsplit_files
        else []
    )
    for line_ending, files in files_by_ending.items():
        dfs.extend(_read_splits(spark, files, line_ending, native_df.schema, options))
    return reduce(lambda left, right: left.union(right), dfs)


def _read_files(
    spark: SparkSession,
    files: Collection[str],
    schema: StructType,
    options: Mapping[str, str],
    multi_line: bool,
) -> DataFrame:
    return spark.read.options(**options).csv(
        _to_reader_paths(files), schema, multiLine=multi_line
    )


def _read_splits(
    spark: SparkSession,
    files: set[str],
    line_ending: str,
    schema: StructType,
    options: Mapping[str, str],
) -> Iterator[DataFrame]:
    """Read large files by split. Files with one record per line need no shuffle or staged copy."""
    lines_df = _lines(spark, files, line_ending)
    text = col("text")
    separator = options["sep"]
    # Spark's line-based reader would also split lines at carriage returns and drop blank lines.
    needs_assembly = (
        _ends_inside_quotes(text, separator)
        | text.contains("\r")
        | text.rlike(r"\A[\x00- ]++\z")
    )
    multi_line_files = {
        row.path
        for row in lines_df.filter(needs_assembly).select("path").distinct().collect()
    }
    if files - multi_line_files:
        yield _read_files(
            spark, files - multi_line_files, schema, options, multi_line=False
        )
    if multi_line_files:
        for file in multi_line_files:
            # Read the first row so that Spark validates the file's header.
            _read_files(spark, [file], schema, options, multi_line=True).first()
        positional_schema = ", ".join(
            f"_{index} string" for index in range(len(schema))
        )
        fields = from_csv(text, positional_schema, {**options, "multiLine": "true"})
        records_df = _assemble_records(
            _lines(spark, multi_line_files, line_ending), separator
        )
        yield records_df.select(inline(array(fields))).toDF(*schema.names)


def _to_reader_paths(files: Collection[str]) -> list[str]:
    return escape_glob_paths(sorted(map(unquote, files)))


def _detect_line_ending(spark: SparkSession, file: str) -> str:
    """Return the file's first line break, which Spark uses as the whole file's line ending."""
    path = spark._jvm.org.apache.hadoop.fs.Path(unquote(file))
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    ) as stream:
        return re.search(rb"\r\n?|\n", stream.readNBytes(_HEAD_BYTES) + b"\n")[
            0
        ].decode()


def _lines(spark: SparkSession, files: Collection[str], line_ending: str) -> DataFrame:
    """Read each line's ``text`` and split. As in Spark's reader, a bare LF always ends a line."""
    text_by_ending = {
        "\n": col("value"),
        "\r\n": regexp_replace("value", r"\r\z", ""),
        "\r": explode(split("value", "\n")),
    }
    return spark.read.text(_to_reader_paths(files), lineSep=line_ending[-1]).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        text_by_ending[line_ending].alias("text"),
    )


def _ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check if text that starts a record ends inside quotes, which only open at a field's start."""
    sep_pattern = re.escape(separator)
    open_quote_pattern = '"[^"]*+(?:""[^"]*+)*+'
    unquoted_pattern = (
        f"[^{sep_pattern}]*+" if len(separator) == 1 else f"(?:(?!{sep_pattern}).)*+"
    )
    field_pattern = f'(?:{open_quote_pattern}"|(?!")){unquoted_pattern}{sep_pattern}'
    return text.contains('"') & text.rlike(
        rf"(?s)\A(?:{field_pattern})*+{open_quote_pattern}\z"
    )


def _assemble_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Assemble each record's ``text``. At most two fragments per split need a cross-split merge."""
    n_tasks = partition_count(lines_df)
    position_columns = {
        "task": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    lines_df = _with_quote_states(
        lines_df.withColumns(position_columns).repartitionById(n_tasks, "task"),
        separator,
    )
    is_fragment = col("begins_quoted") | col("ends_quoted")
    within_split_df = _merge_record_fragments(
        lines_df.filter(is_fragment).repartitionById(n_tasks, "task"),
        _SPLIT_KEY,
        "serial",
    )
    cross_split_df = _merge_record_fragments(
        within_split_df.filter(is_fragment), ["path"], "split", "serial"
    )
    return (
        lines_df.filter(~is_fragment)
        .unionByName(within_split_df.filter(~is_fragment), allowMissingColumns=True)
        .unionByName(cross_split_df, allowMissingColumns=True)
        .filter(~col("is_header") & (col("text") != ""))
    )


def _with_quote_states(lines_df: DataFrame, separator: str) -> DataFrame:
    """Add the ``begins_quoted``, ``ends_quoted`` and ``is_header`` flags to each line.

    The annotated lines are materialized in the shared directory, because a second scan might
    produce different splits.
    """
    text = col("text")
    from_unquoted = _ends_inside_quotes(text, separator).cast("int")
    from_quoted = _ends_inside_quotes(concat(lit('"'), text), separator).cast("int")
    transition = when(text.contains('"'), from_unquoted + 2 * from_quoted).otherwise(
        _QUOTE_STATE_UNCHANGED
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("serial")
    line_states_df = materialize_to_parquet(
        _accumulate_quote_transitions(
            lines_df.withColumn("effect", transition), split_window
        ),
        "traced-lines",
    )

    splits_df = line_states_df.groupBy("path", "split").agg(
        max_by("after", "serial").alias("effect"),
        F.min(when(text != "", col("serial"))).alias("first"),
    )
    file_window = Window.partitionBy("path").orderBy("split")
    start_states_df = _accumulate_quote_transitions(splits_df, file_window).select(
        "path",
        "split",
        (col("before") % 2).alias("start"),
        when(count("first").over(file_window) == 1, col("first")).alias("header"),
    )
    return left_lookup(
        line_states_df,
        materialise_lookup(start_states_df),
        {"path": "path", "split": "split"},
    ).withColumns(
        {
            "begins_quoted": getbit("before", "start") == 1,
            "ends_quoted": getbit("after", "start") == 1,
            "is_header": col("serial").eqNullSafe(col("header")),
        }
    )


def _accumulate_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's transition (``effect``) with cumulative ones ``before`` and ``after`` it.

    A transition either resets the quote state to a fixed value, preserves it or flips it, so the
    state follows from the number of flips since the last reset.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    transition = col("effect")
    flips = col("flips")
    flips_at_reset = F.max(
        when(transition.isin(0b00, 0b11), flips - transition % 2)
    ).over(running_window)
    after = coalesce(
        (flips - flips_at_reset) % 2 * 0b11, _QUOTE_STATE_UNCHANGED - flips % 2
    )
    return (
        transitions_df.withColumn("flips", F.sum(transition % 2).over(running_window))
        .withColumn("after", after.cast("int"))
        .withColumn("before", lag("after", default=_QUOTE_STATE_UNCHANGED).over(window))
        .drop("effect", "flips")
    )


def _merge_record_fragments(
    fragments_df: DataFrame, partition_by: Sequence[str], *order_by: str
) -> DataFrame:
    """Append each fragment that starts inside quotes to the preceding fragment."""
    record_id = count_if(~col("begins_quoted")).over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    sorted_texts = sort_array(collect_list(struct(*order_by, "text")))["text"]
    return (
        fragments_df.withColumn("record", record_id)
        .groupBy(*partition_by, "record")
        .agg(
            *(
                F.min(name).alias(name)
                for name in (*order_by, "begins_quoted", "ends_quoted")
            ),
            F.max("is_header").alias("is_header"),
            array_join(sorted_texts, "\n").alias("text"),
        )
    )
