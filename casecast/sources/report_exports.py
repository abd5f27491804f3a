"""Load comma-separated report exports and quarantine malformed lines.

Fields are mapped by position. Only empty fields become null, which preserves the country code
``NA``. Codes stay strings to preserve their leading zeros.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    get,
    isnotnull,
    isnull,
    size,
    transform,
    when,
)

from casecast.functions.columns import item_at
from casecast.functions.numbers import NUMBER_PATTERN, is_integer, is_number
from casecast.schema import LEVEL, NUMERIC_COLUMNS, REPORT_FIELDS, TEXT_FIELDS
from casecast.sources.lines import filter_data_lines, with_fields
from casecast.storage.versioned import VersionedTable

SEPARATOR = ","

_LINE_ID_COLUMNS = ("file_id", "file_name", "line_no")
_REJECTED_COLUMNS = (*_LINE_ID_COLUMNS, "reason", "bad_column", "line_text")
_OPTIONAL_NUMBERS_PATTERN = rf"\A(?:{NUMBER_PATTERN})?+(?:\n(?:{NUMBER_PATTERN})?+)*+\z"
_FIELD_TYPES = {
    **dict.fromkeys(TEXT_FIELDS, "string"),
    LEVEL: "int",
    **dict.fromkeys(NUMERIC_COLUMNS, "double"),
}


@dataclass(frozen=True)
class LoadedReports:
    """The typed reports, keyed by ``file_id`` and ``line_no``, and the quarantined lines."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, stored_df: DataFrame) -> "LoadedReports":
        """Split rows written by :func:`load_reports`; each side's scan skips the other's files."""
        accepted_df = stored_df.filter(isnull("reason"))
        rejected_df = stored_df.filter(isnotnull("reason"))
        return cls(
            accepted_df.select(*_LINE_ID_COLUMNS, *REPORT_FIELDS),
            rejected_df.select(*_REJECTED_COLUMNS),
        )


def load_reports(
    lines_df: DataFrame, table: VersionedTable, version: int | None = None
) -> LoadedReports:
    """Parse the lines once and store accepted and rejected rows in one atomic write.

    The version directory is partitioned into ``status=accepted`` and ``status=rejected``.
    """
    is_accepted = col("reason").isNull()
    values = when(
        is_accepted, transform("fields", lambda field: when(field != "", field))
    )
    typed_columns = [
        get("values", index).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(_FIELD_TYPES.items())
    ]
    validated_df = _validate_lines(lines_df).withColumn("values", values)
    output_df = validated_df.select(
        *_LINE_ID_COLUMNS,
        *typed_columns,
        "reason",
        "bad_column",
        when(~is_accepted, col("line_text")).alias("line_text"),
        when(is_accepted, "accepted").otherwise("rejected").alias("status"),
    )
    return LoadedReports.of(table.write(output_df, version, partition_by=["status"]))


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines with their location, rejection reason and first invalid column."""
    return (
        _validate_lines(lines_df)
        .filter(col("reason").isNotNull())
        .select(*_REJECTED_COLUMNS)
    )


def filter_complete_lines(lines_df: DataFrame) -> DataFrame:
    """Return data lines with the expected number of ``fields``, without validating the values."""
    return with_fields(filter_data_lines(lines_df), SEPARATOR).filter(
        _has_expected_field_count()
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    level = get("fields", REPORT_FIELDS.index(LEVEL))
    is_level_valid = (level == "") | (
        is_integer(level) & level.try_cast("int").isNotNull()
    )
    # One regex match validates all numeric fields; only failing lines are checked field by field.
    numeric_fields = F.slice("fields", -len(NUMERIC_COLUMNS), len(NUMERIC_COLUMNS))
    are_numbers_valid = array_join(numeric_fields, "\n").rlike(
        _OPTIONAL_NUMBERS_PATTERN
    )
    valid_flags = transform(
        numeric_fields, lambda field: (field == "") | is_number(field)
    )
    bad_numeric_column = item_at(
        NUMERIC_COLUMNS, array_position(valid_flags, False) - 1
    )
    bad_column = when(~is_level_valid, LEVEL).when(
        ~are_numbers_valid, bad_numeric_column
    )
    reason = when(~_has_expected_field_count(), "field_count").when(
        isnotnull("bad_column"), "bad_number"
    )
    return (
        with_fields(filter_data_lines(lines_df), SEPARATOR)
        .withColumn("bad_column", when(_has_expected_field_count(), bad_column))
        .withColumn("reason", reason)
    )


def _has_expected_field_count() -> Column:
    return size("fields") == len(REPORT_FIELDS)
