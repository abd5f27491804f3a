"""Strict date and timestamp parsing and formatting, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    lit,
    raise_error,
    replace,
    timestamp_add,
    when,
)

from casecast.functions.columns import ColumnOrName, column

# Matches a date with an optional time. Spark's casts reject invalid dates but accept padded,
# abbreviated or zone-suffixed strings, so validate the format first.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def parse_time(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` as ``timestamp_ntz``; the time defaults to midnight.

    Invalid input returns null, or fails the query if ``strict`` is set.
    """
    return _parse(column(text), "timestamp_ntz", strict)


def parse_day(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a date or timestamp string as a date, using the rules of :func:`parse_time`."""
    return _parse(column(text), "date", strict)


def _parse(text: Column, data_type: str, strict: bool) -> Column:
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a valid time: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of a ``timestamp_ntz``."""
    return column(timestamp).cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    timestamp = column(timestamp)
    return timestamp_add(
        "HOUR", hour(timestamp), to_calendar_date(timestamp).cast("timestamp_ntz")
    )


def date_key(day: ColumnOrName) -> Column:
    """Format a date as a ``yyyyMMdd`` string, which sorts chronologically."""
    return replace(column(day).cast("string"), lit("-"))


def key_of_day(day: date) -> str:
    """Format a Python date as ``yyyyMMdd``, matching :func:`date_key`."""
    return day.isoformat().replace("-", "")


def parse_date_key(key: str) -> date | None:
    """Parse a date key, returning ``None`` unless it is a valid date in ``yyyyMMdd`` format."""
    try:
        day = date.fromisoformat(key)
    except ValueError:
        return None
    return day if key_of_day(day) == key else None
