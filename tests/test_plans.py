"""Tests for the physical plan properties that determine performance at scale."""

import logging
import re

import pytest
from pyspark.sql.functions import col

from casecast.operators import encoding, joins, layout
from casecast.plans import holdouts, prediction_logs, preparation, stored_runs
from casecast.plans.inputs import read_prepared
from casecast.schema import IDENTIFIERS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    run_named_statement,
)


@pytest.fixture
def large_scan(monkeypatch):
    """Patch the partition count so that queries are planned as for a large input."""
    monkeypatch.setattr(layout, "partition_count", lambda _: 10_000)


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange\b", get_physical_plan(df)))


@pytest.mark.usefixtures("large_scan")
def test_preparation_prunes_columns_and_does_not_shuffle(spark, small_dir):
    df = read_prepared(spark, small_dir).rows
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(df)
    assert count_shuffles(df) == 0
    assert plan.count("BroadcastHashJoin") == 3
    assert "Python" not in plan
    assert [name for name in IDENTIFIERS if name in plan] == []


@pytest.mark.usefixtures("large_scan")
def test_prediction_uses_one_python_eval_and_does_not_shuffle(spark, small_dir):
    assert count_shuffles(stored_runs.predict_with_latest_run(spark, small_dir)) == 0
    assert (
        get_physical_plan(stored_runs.input_importance(spark, small_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_exact_split_does_not_shuffle(spark, small_dir):
    assert count_shuffles(holdouts.split_exact_fraction(spark, small_dir)) == 0


def test_prediction_log_is_shuffled_once(spark, small_dir):
    plan = get_physical_plan(prediction_logs.compute_r2_by_run(spark, small_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan)
    assert (
        sorted(shuffle_keys) == ["row_id", "row_id", "run_id"]
        and plan.count("Exchange") == 3
    )


def test_largest_errors_are_limited_before_shuffle(spark, small_dir):
    plan = get_physical_plan(prediction_logs.find_largest_errors(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_last_value_table_is_cached_with_doubled_partition_count(
    spark, small_dir, caplog
):
    with caplog.at_level(logging.INFO, "casecast"):
        prepared_df = preparation.prepare_label_features_last(spark, small_dir)
    assert "partitions: 1 before, 2 after" in caplog.text
    assert layout.partition_count(prepared_df) == 2
    assert "InMemoryTableScan" in get_physical_plan(prepared_df.select("row_id"))
    prepared_df.unpersist()


def test_oversized_lookups_give_same_rows_with_sort_merge_join(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(encoding, "MAX_LISTED_VALUES", 0)
    df = read_prepared(spark, awkward_dir).rows.select(*preparation.PREPARED_COLUMNS)
    assert get_physical_plan(df).count("SortMergeJoin") == 3
    assert_same_rows(df, run_named_statement(awkward_dir, "prepare_label_features"))


def test_shuffled_lookup_uses_skew_join_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = joins.materialise_lookup(
        spark.range(60_000).select(col("id").alias("code"), -col("id"))
    )
    skew_join_config = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_config):
        joined_df = joins.left_lookup(skewed_df, lookup, {"code": "key"})
        assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)
