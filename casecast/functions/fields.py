"""Split a line of delimited text into fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from casecast.functions.columns import ColumnOrName, column


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line into an array of unquoted, untrimmed fields; empty fields are empty strings.

    A double-quoted field may contain separators and escapes quotes by doubling them. Unlike
    ``from_csv``, this preserves the actual field count and needs no schema up front.
    """
    line = column(line)
    escaped_sep = re.escape(separator)
    # A line never contains a newline, so it is a safe placeholder for separators outside quotes.
    field_pattern = rf'(?:"([^"]*+(?:""[^"]*+)*+)"|([^{escaped_sep}]*+)){escaped_sep}'
    delimited = regexp_replace(concat(line, lit(separator)), field_pattern, "$1$2\n")
    unquoted = replace(
        delimited.substr(lit(1), length(delimited) - 1), lit('""'), lit('"')
    )
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(
        split(line, escaped_sep)
    )
