"""Example-based and property-based tests for the DataFrame operators."""

import math
from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from casecast.operators import encoding, sampling
from casecast.operators.panel import (
    LAST,
    MAX_PAD,
    SurveyCounts,
    build_panel_with_counts,
    build_daily_panel,
)
from casecast.operators.ranking import with_row_number
from casecast.operators.reshape import drop_columns, fill_missing, melt, rename_columns
from casecast.plans import preparation
from casecast.sources.tables import create_literal_df
from casecast.storage.versioned import VersionedTable
from tests.support import assert_same_rows, to_sorted_rows, session_settings

SURVEY_SCHEMA = "date_time string, alba double, bree double, `st. bert` double"
SURVEY = [
    ("2020-03-01 08:00:00", 10, 30, None),
    ("2020-03-01 20:00:00", 7, math.nan, None),
    ("2020-03-04 09:00:00", None, 40, 2.5),
    ("2020-03-02 12:00:00", 12, 35, 1),
    ("2020-03-06 23:59:59", 20, None, 3),
    ("soon", 99, 99, 99),
]
EXPECTED_PANELS = {
    MAX_PAD: [
        (10, 30, 0),
        (12, 35, 1),
        (12, 35, 1),
        (0, 40, 2.5),
        (0, 40, 2.5),
        (20, 0, 3),
    ],
    LAST: [(7, 30, 0), (12, 35, 1), (0, 0, 0), (0, 40, 2.5), (0, 0, 0), (20, 0, 3)],
}


@pytest.mark.parametrize("mode", EXPECTED_PANELS)
def test_panel_matches_expected_rows_and_counts(spark, mode):
    panel_df, counts = build_panel_with_counts(
        create_literal_df(spark, SURVEY, SURVEY_SCHEMA), mode
    )
    expected = [
        (date(2020, 3, day), country, float(value))
        for day, values in enumerate(EXPECTED_PANELS[mode], start=1)
        for country, value in zip(["alba", "bree", "st. bert"], values)
    ]
    assert_same_rows(panel_df, expected)
    assert counts == SurveyCounts(input_rows=6, rows_left_out=1, observed_days=4)


READING_STRATEGY = st.tuples(
    st.integers(0, 12), *[st.none() | st.integers(-5, 120)] * 3
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(READING_STRATEGY, min_size=1, max_size=15))
def test_forward_filled_panel_matches_pandas_resampling(spark, readings):
    rows = [
        (str(date(2020, 2, 25) + timedelta(days)), *values)
        for days, *values in readings
    ]
    survey_df = create_literal_df(spark, rows, SURVEY_SCHEMA)
    wide_pdf = (
        pd.DataFrame(rows, columns=survey_df.columns)
        .set_index("date_time")
        .astype(float)
    )
    filled_pdf = (
        wide_pdf.groupby(pd.to_datetime(wide_pdf.index))
        .max()
        .asfreq("D", "pad")
        .fillna(0)
    )
    expected = [
        (day.date(), name, value) for (day, name), value in filled_pdf.stack().items()
    ]
    assert_same_rows(build_daily_panel(survey_df), expected)


def test_unknown_panel_mode_raises(spark):
    with pytest.raises(ValueError, match="panel modes"):
        build_daily_panel(create_literal_df(spark, SURVEY, SURVEY_SCHEMA), "mean")


def test_projections_match_column_names_literally(spark):
    df = create_literal_df(
        spark, [(1, None, math.nan)], "id int, `a.b` double, `3166-1` double"
    )
    assert drop_columns(df, ["a.b"]).columns == ["id", "3166-1"]
    assert rename_columns(df, {"id": "a.b", "a.b": "id"}).columns == [
        "a.b",
        "id",
        "3166-1",
    ]
    filled_df = fill_missing(df, ["3166-1"])
    assert_same_rows(
        melt(filled_df, ["id"], "name", "value"), [(1, "a.b", None), (1, "3166-1", 0.0)]
    )
    assert fill_missing(df, ["a.b"]).first()["a.b"] == 0
    with pytest.raises(ValueError, match="lacks the columns"):
        drop_columns(df, ["ID"])


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(df, [desc("id")], "position", start=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(numbered_df.collect()) == [(i, 5000 - i) for i in range(5000)]


@pytest.mark.parametrize("listed_limit", [100, 3, 0])
def test_label_encoding_follows_sort_order_at_any_vocabulary_size(
    spark, monkeypatch, listed_limit
):
    monkeypatch.setattr(encoding, "MAX_LISTED_VALUES", listed_limit)
    texts = ["", "10", "2", "B", "a", "～", "\U0001f600"]
    pairs = [(text, number) for text in [*texts, None] for number in (2, 10, None)]
    df = create_literal_df(spark, pairs, "text string, number int")
    text_vocab, number_vocab = encoding.fit_vocabularies(df, ["text", "number"])
    encoded_df = number_vocab.encode(text_vocab.encode(df, "text", "a"), "number", "b")
    labels = {text: label for label, text in enumerate(texts)} | {
        2: 0,
        10: 1,
        None: None,
    }
    assert (text_vocab.size, number_vocab.size) == (7, 2)
    assert_same_rows(encoded_df, [(*pair, *map(labels.get, pair)) for pair in pairs])
    assert (
        text_vocab.decode(encoded_df, "a", "again")
        .where("NOT again <=> text")
        .isEmpty()
    )


def test_one_hot_columns_keep_every_category(spark):
    reports = [
        (1, "st. b", date(2020, 3, 2)),
        (2, "a", None),
        (3, None, date(2020, 2, 29)),
    ]
    df = create_literal_df(spark, reports, "id int, land string, day date")
    encoded_df = encoding.one_hot_columns(df, ["land", "day"])
    assert encoded_df.columns == [
        "id",
        "land_a",
        "land_st. b",
        "day_20200229",
        "day_20200302",
    ]
    assert to_sorted_rows(encoded_df) == [
        (1, 0, 1, 0, 1),
        (2, 1, 0, 0, 0),
        (3, 0, 0, 1, 0),
    ]


def test_stored_indicators_read_as_named_ml_vectors(spark, awkward_dir, tmp_path):
    prepared_rows = preparation.prepare_one_hot_features(
        spark, awkward_dir, tmp_path
    ).collect()
    indicator_names = dict(
        VersionedTable(spark, tmp_path / "indicators").read().collect()
    )
    schema = StructType().add("row_id", "long").add("indicators", VectorUDT())
    (version_dir,) = VersionedTable(spark, tmp_path / "rows").versions().values()
    vectors = dict(spark.read.schema(schema).parquet(version_dir).collect())
    for row in prepared_rows:
        vector = vectors[row.row_id]
        assert vector == SparseVector(
            len(indicator_names), dict.fromkeys(vector.indices.tolist(), 1)
        )
        active_names = [
            name for name in (row.country_indicator, row.date_indicator) if name
        ]
        assert [indicator_names[i] for i in vector.indices] == active_names


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [
        (0, 0.33, 0),
        (1, 0.33, 1),
        (8, 0.33, 3),
        (100, 0.33, 33),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_exact_split_rounds_test_size_up(spark, n_rows, share, n_test):
    split_df = sampling.split_exact(spark.range(n_rows), ["id"], share=share)
    assert sampling.filter_test_rows(split_df).count() == n_test
    assert sampling.filter_train_rows(split_df).count() == n_rows - n_test


def test_multi_pass_exact_split_matches_single_pass(spark, monkeypatch):
    df = spark.range(50_000).selectExpr(
        "string(id % 7) AS text", "int(id / 7) AS number"
    )
    single_pass_rows = to_sorted_rows(sampling.split_exact(df, df.columns))
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 0)
    assert to_sorted_rows(sampling.split_exact(df, df.columns)) == single_pass_rows
    assert sum(is_test for *_, is_test in single_pass_rows) == 16_500


@pytest.mark.parametrize(
    "draw",
    [
        sampling.split_exact,
        sampling.split_by_chance,
        lambda df, keys, seed: sampling.sample_exact(df, 5, keys, seed),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    df = spark.range(500)
    shuffled_df = df.repartition(3).sortWithinPartitions(desc("id"))
    assert to_sorted_rows(draw(df, ["id"], 1)) == to_sorted_rows(
        draw(shuffled_df, ["id"], 1)
    )
    assert to_sorted_rows(draw(df, ["id"], 1)) != to_sorted_rows(draw(df, ["id"], 2))


def test_sample_is_not_biased_towards_test_rows(spark):
    split_df = sampling.split_by_chance(spark.range(20_000), ["id"], seed=3)
    sample = sampling.sample_exact(split_df, 1000, ["id"], seed=3).collect()
    assert 280 < sum(row.is_test for row in sample) < 380
