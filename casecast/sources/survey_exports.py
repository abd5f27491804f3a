"""Parse semicolon-separated survey exports using each file's own header.

A header lists the timestamp column followed by countries. The countries and their order vary
between files, so reading all files with one schema would misalign the columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    get,
    inline_outer,
    isnull,
    lit,
    size,
    when,
)

from casecast.functions.fields import split_fields
from casecast.functions.numbers import parse_number
from casecast.functions.times import parse_time
from casecast.operators.reshape import with_materialized_column
from casecast.schema import MASK
from casecast.sources.lines import filter_data_lines, with_fields

SEPARATOR = ";"


def parse_readings(lines_df: DataFrame) -> DataFrame:
    """Unpivot to one row per accepted line and country; non-numeric values become null.

    If the header lists no countries, a line yields one row with a null country, which preserves
    its timestamp.
    """
    country_values = arrays_zip(
        _drop_time_field("header_fields"), _drop_time_field("fields")
    )
    return (
        _validate_lines(lines_df)
        .filter(col("reason").isNull())
        .select(
            "file_name",
            "observed_at",
            inline_outer(country_values).alias("country", MASK),
        )
        .withColumn(MASK, parse_number(MASK))
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines whose field count differs from the header's or whose timestamp is invalid."""
    rejected_df = _validate_lines(lines_df).filter(col("reason").isNotNull())
    return rejected_df.select("file_id", "file_name", "line_no", "reason", "line_text")


def extract_header_countries(lines_df: DataFrame) -> DataFrame:
    """Return each distinct ``country`` in the headers, including files without readings."""
    headers_df = lines_df.filter(col("line_no") == 1).select("line_text").distinct()
    countries = explode(_drop_time_field("fields")).alias("country")
    return with_fields(headers_df, SEPARATOR).select(countries).distinct()


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    has_wrong_field_count = size("fields") != size("header_fields")
    reason = when(has_wrong_field_count, "field_count").when(
        isnull("observed_at"), "bad_time"
    )
    fields_df = with_fields(filter_data_lines(lines_df), SEPARATOR)
    with_header_df = with_materialized_column(
        fields_df, "header_fields", split_fields("header", SEPARATOR)
    )
    parsed_df = with_materialized_column(
        with_header_df, "observed_at", parse_time(get("fields", 0))
    )
    return parsed_df.withColumn("reason", reason)


def _drop_time_field(fields_column: str) -> Column:
    return F.slice(fields_column, lit(2), size(fields_column))
