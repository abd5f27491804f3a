"""Tests for table storage under reruns, repeated merges and partial writes."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from casecast.ml.runs import RunStore
from casecast.operators import joins, merging
from casecast.plans.inputs import read_panel, read_reports, read_runs, read_updates
from casecast.plans.stored_runs import publish_stored_runs
from casecast.plans.updates import (
    ReportTable,
    TrainingTable,
    refresh_prepared_table,
    upsert_report_updates,
)
from casecast.sources.tables import create_literal_df
from casecast.storage.keyed import KeyedTable
from casecast.storage.versioned import VersionedTable
from casecast.storage.workspace import get_shared_dir
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    run_named_statement,
)


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.write(spark.range(9).filter("if(id < 8, true, raise_error('stopped'))"))
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert (table.read().count(), table.read(0).count(), table.read_all().count()) == (
        5,
        3,
        8,
    )


def test_existing_version_is_not_overwritten(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.write(spark.range(3), version=7)
    assert (
        table.write(spark.range(5), version=7).count() == table.read_all().count() == 3
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_out_of_order_merges_keep_highest_precedence(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    def make_df(*rows):
        return create_literal_df(spark, rows, "key string, rank int, value int")

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    table = KeyedTable(spark, tmp_path, ["key"], ["rank"], compact_after=2)
    table.create(make_df(("a", None, 1), ("b", None, 2), ("c", 5, 3)))
    newer_df = make_df(("a", 2, None), ("d", 2, 40))
    older_df = make_df(("a", 1, 10), ("c", 1, 30), ("d", 1, 4))
    for changes_df in (newer_df, older_df, older_df):
        table.merge(changes_df)
        assert to_sorted_rows(table.read()) == [
            ("a", 2, None),
            ("b", None, 2),
            ("c", 5, 3),
            ("d", 2, 40),
        ]
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_upsert_recovers_from_partial_write(spark, awkward_dir, tmp_path):
    upsert_report_updates(spark, awkward_dir, tmp_path)
    max(tmp_path.glob("reports/snapshots/*/_SUCCESS")).unlink()
    rerun_df = upsert_report_updates(spark, awkward_dir, tmp_path)
    assert_same_rows(
        rerun_df, run_named_statement(awkward_dir, "upsert_report_updates")
    )

    table = ReportTable(spark, tmp_path)
    undated_history_df = table.undated_history()
    undated_updates_df = table.undated_updates()
    assert (
        undated_history_df.count()
        == run_named_statement(awkward_dir, "timed_reports")["report_day"].null_count
    )
    assert (
        undated_updates_df.count()
        == run_named_statement(awkward_dir, "timed_updates")["report_day"].null_count
    )


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = refresh_prepared_table(spark, awkward_dir, tmp_path)
    second_df = refresh_prepared_table(spark, awkward_dir, tmp_path)
    assert {row.change_type for row in first_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(second_df, first_df.withColumn("change_type", lit("unchanged")))
    assert VersionedTable(spark, tmp_path / "changes").read().isEmpty()


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    table = TrainingTable(spark, tmp_path, read_panel(spark, awkward_dir))
    table.create(read_reports(spark, awkward_dir))
    updates_df = read_updates(spark, awkward_dir)
    table.refresh(updates_df.filter("hour(issued_at) >= 2"))
    table.refresh(updates_df.filter("hour(issued_at) < 2"))
    expected = run_named_statement(awkward_dir, "refresh_prepared_table").drop_columns(
        "change_type"
    )
    assert_same_rows(table.read(), expected)


def test_large_refresh_is_read_back_without_join(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    first_df = refresh_prepared_table(spark, awkward_dir, tmp_path)
    assert "Join" not in get_physical_plan(first_df)
    assert_same_rows(
        first_df, run_named_statement(awkward_dir, "refresh_prepared_table")
    )

    second_df = refresh_prepared_table(spark, awkward_dir, tmp_path)
    assert_same_rows(second_df, first_df.withColumn("change_type", lit("unchanged")))
    assert VersionedTable(spark, tmp_path / "changes").read().isEmpty()
    assert len(VersionedTable(spark, tmp_path / "snapshots").versions()) == 2


@pytest.mark.parametrize("words, most_paired", [(merging.BITMAP_WORDS, 60), (1, 1000)])
def test_large_upsert_avoids_shuffling_unaffected_rows(
    spark, monkeypatch, words, most_paired
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(merging, "BITMAP_WORDS", words)
    current_df = spark.range(1000).selectExpr("int(id) AS key", "0 AS rank")
    changes_df = spark.range(950, 1010).selectExpr("id AS key", "1 AS rank")
    with patch.object(merging, "align", wraps=merging.align) as align_spy:
        merged_df = merging.upsert(current_df, changes_df, ["key"], ["rank"])
    assert 50 <= align_spy.call_args.args[0].count() <= most_paired
    assert_same_rows(merged_df, [(key, int(key >= 950)) for key in range(1010)])


def test_publishing_runs_is_idempotent(spark, awkward_dir, tmp_path):
    publish_stored_runs(spark, awkward_dir, tmp_path)
    rerun_df = publish_stored_runs(spark, awkward_dir, tmp_path)
    assert_same_rows(rerun_df, run_named_statement(awkward_dir, "publish_stored_runs"))


def test_model_round_trips_through_run_store(spark, awkward_dir, tmp_path):
    store = RunStore(spark, tmp_path)
    store.create_experiment("planned")
    assert store.latest("planned") is None
    store.publish(read_runs(spark, awkward_dir))
    assert store.latest("my_experiment").run_id == 7

    run_id = store.save(store.load(5), "my_experiment")
    assert store.save(store.load(7), "my_experiment", run_id) == run_id == 10
    models = dict(store.runs().select("run_id", "stored_model").collect())
    assert models[10] == models[5]
    assert store.latest("my_experiment").run_id == 10
    assert store.experiments().count() == 4
    with pytest.raises(KeyError):
        store.load(11)
