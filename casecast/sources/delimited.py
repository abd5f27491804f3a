"""A generic reader for well-formed delimited files with the same header."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, when

from casecast.functions.columns import column, require_columns
from casecast.sources.inference import infer_columns
from casecast.sources.multi_line import read_multi_line

# Null markers commonly written by spreadsheets and dataframe libraries.
COMMON_MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
    "escape": '"',
    "mode": "FAILFAST",
}


def read_delimited(
    spark: SparkSession,
    uri: str,
    separator: str = ",",
    missing_tokens: Collection[str] = (),
    text_columns: Collection[str] = (),
    sample_share: float = 1.0,
    multi_line: bool = False,
) -> DataFrame:
    """Read a file, or a directory recursively, into ``bigint``, ``double`` and ``string`` columns.

    Empty fields and ``missing_tokens`` are read as null. Types are inferred from about
    ``sample_share`` of the rows, with a full scan for columns that are all null in the sample.
    ``text_columns``, integers that overflow ``bigint`` and timestamps remain strings, so the
    session time zone has no effect. A malformed line, or a value that cannot be cast to the type
    inferred from the sample, fails the query instead of becoming null.

    With ``multi_line``, quoted fields may contain line breaks. In either mode, large files are
    split across tasks unless they are compressed.
    """
    options = {**_CSV_OPTIONS, "sep": separator}
    if multi_line:
        raw_df = read_multi_line(spark, str(uri), options)
    else:
        raw_df = spark.read.options(**options).csv(str(uri))
    require_columns(raw_df, text_columns)
    string_exprs = {
        name: when(~column(name).isin("", *missing_tokens), column(name))
        for name in raw_df.columns
    }
    types = dict.fromkeys(text_columns, "string")
    if sample_share < 1:
        types |= _infer_unresolved_types(
            raw_df.sample(fraction=float(sample_share), seed=0), string_exprs, types
        )
    types |= _infer_unresolved_types(raw_df, string_exprs, types)
    return raw_df.select(
        *(
            string_exprs[name].cast(types.get(name, "double")).alias(name)
            for name in string_exprs
        )
    )


def _infer_unresolved_types(
    df: DataFrame, string_exprs: Mapping[str, Column], resolved_cols: Collection[str]
) -> dict[str, str]:
    """Infer the type of each unresolved column that has a non-null value in ``df``."""
    unresolved_cols = [name for name in string_exprs if name not in resolved_cols]
    if not unresolved_cols:
        return {}
    records = df.select(
        array(*(string_exprs[name] for name in unresolved_cols)).alias("fields")
    )
    inferred_cols = infer_columns(records, unresolved_cols, check_range=True)
    return {
        col.name: col.data_type
        for col in inferred_cols
        if col.counts.n_empty < col.counts.total
    }
