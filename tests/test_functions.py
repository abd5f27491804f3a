"""Tests for column expressions. The malformed strings are synthetic test data."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from casecast.functions import aggregates
from casecast.functions.errors import ErrorMetrics
from casecast.functions.fields import split_fields
from casecast.functions.hashing import portable_hash
from casecast.functions.numbers import parse_number
from casecast.functions.python import apply_elementwise
from casecast.functions.times import date_key, truncate_to_hour, parse_day, parse_time
from casecast.sources.tables import create_literal_df
from tests.tables import INVALID_TIMES, INVALID_NUMERIC_STRINGS


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, zip(values), f"x {data_type}").select(expression)
    return [value for (value,) in df.collect()]


def test_timestamps_are_parsed_without_time_zone(spark):
    texts = ["2020-02-29", "2020-03-08 02:30:00"]
    timestamps = [datetime(2020, 2, 29), datetime(2020, 3, 8, 2, 30)]
    assert evaluate(spark, parse_time("x"), texts) == timestamps
    assert evaluate(spark, truncate_to_hour(parse_time("x")), texts)[1] == datetime(
        2020, 3, 8, 2
    )
    assert evaluate(spark, parse_day("x"), texts) == [ts.date() for ts in timestamps]
    assert evaluate(spark, date_key(parse_day("x")), [*texts, "0999-01-02"]) == [
        "20200229",
        "20200308",
        "09990102",
    ]


@pytest.mark.parametrize("parse", [parse_time, parse_day])
def test_invalid_timestamps_return_null_or_raise_in_strict_mode(spark, parse):
    assert set(evaluate(spark, parse("x"), [*INVALID_TIMES, "2020-03-01\n"])) == {None}
    assert evaluate(spark, parse("x", strict=True).isNull(), [None, "2020-03-01"]) == [
        True,
        False,
    ]
    with pytest.raises(SparkRuntimeException, match="not a valid time: 2020-02-30"):
        evaluate(spark, parse("x", strict=True), ["2020-02-30"])


def test_parse_number_accepts_only_valid_numeric_strings(spark):
    assert evaluate(spark, parse_number("x"), ["+5", "007", "-1.5E-1"]) == [5, 7, -0.15]
    assert set(
        evaluate(spark, parse_number("x"), [*INVALID_NUMERIC_STRINGS, "", None, "5\n"])
    ) == {None}


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,;"\\$é\U0001f600'), min_size=1, max_size=6), min_size=20
    )
)
def test_split_fields_round_trips_csv_records(spark, records):
    for separator, quoting in [(",", csv.QUOTE_MINIMAL), (";", csv.QUOTE_ALL)]:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerows(records)
        lines = buffer.getvalue().splitlines()
        assert evaluate(spark, split_fields("x", separator), lines) == records


def test_split_fields_handles_very_long_quoted_field(spark):
    line = 'a,"' + 'x,""' * 100_000 + '",'
    assert evaluate(spark, split_fields("x", ","), [line]) == [
        ["a", 'x,"' * 100_000, ""]
    ]


def test_portable_hash_matches_known_value(spark):
    assert evaluate(spark, portable_hash(["x"], 42), [7], "bigint") == [1994382085]


def test_r2_is_not_a_squared_correlation(spark):
    pairs = [(1, 2), (2, 2), (3, 4), (6, 5), (100, None), (None, 100)]
    df = create_literal_df(spark, pairs, "actual double, prediction double")
    metrics = ErrorMetrics()
    metrics_df = df.agg(
        metrics.count(), metrics.bias(), metrics.mae(), metrics.mse(), metrics.r2()
    )
    assert metrics_df.first() == pytest.approx((4, 0.25, 0.75, 0.75, 1 - 3 / 14))


def test_aggregates_are_exact_for_constant_columns(spark):
    df = spark.range(1000).select("id", lit(0.1).alias("x"))
    stats_df = df.agg(
        aggregates.mean("x"),
        aggregates.scale("x"),
        aggregates.centered_sum_of_squares("x"),
        aggregates.correlation("id", "x"),
        ErrorMetrics("x", "id").r2(),
    )
    assert stats_df.first() == (0.1, 1.0, 0.0, None, None)


def test_apply_elementwise_preserves_precision_and_skips_nulls(spark):
    large_int = 2**62 + 1
    increment_expr = apply_elementwise("x", lambda value: value + 1, "bigint")
    assert evaluate(spark, increment_expr, [large_int, None, 1, 1], "bigint") == [
        large_int + 1,
        None,
        2,
        2,
    ]
    length_expr = apply_elementwise("x", len, "int")
    assert evaluate(spark, length_expr, [[1, 2], None, []], "array<int>") == [
        2,
        None,
        0,
    ]
