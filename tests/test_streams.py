"""Tests for stream recovery after stopping between batches or between a write and its commit."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from casecast.functions.times import key_of_day
from casecast.ml.runs import latest_run
from casecast.operators.reports import actual
from casecast.plans.inputs import read_panel, read_reports, read_runs
from casecast.plans.stored_runs import predict_with_latest_run
from casecast.sources.tables import read_table
from casecast.streaming.ingestion import (
    EnrichmentStream,
    ExportStream,
    PanelStream,
    UpsertStream,
    read_export_stream,
)
from casecast.streaming.learning import OnlineTrainingStream, stream_online_training
from casecast.streaming.monitoring import (
    RunningScoreStream,
    ScalerStream,
    ScoringStream,
)
from tests.support import assert_same_rows, write_export_files, run_named_statement


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path):
    """Return a function that streams a table as three files in reverse order, with a restart.

    It simulates a crash after the second micro-batch is written but before it is committed.
    """

    def run_with_restart(table_name, processor_class, *args):
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        landing_dir = tmp_path / "landing"
        stream_dir = tmp_path / "stream"
        landing_dir.mkdir()
        reader = spark.readStream.schema(
            read_table(spark, awkward_dir, table_name).schema
        )
        stream_df = reader.option("maxFilesPerTrigger", 1).parquet(str(landing_dir))
        chunk_size = len(source_table) // 3
        pq.write_table(source_table[2 * chunk_size :], landing_dir / "0.parquet")
        pq.write_table(
            source_table[chunk_size : 2 * chunk_size], landing_dir / "1.parquet"
        )
        processor_class(spark, str(stream_dir), *args).catch_up(stream_df)

        for commit_file in ("1", ".1.crc"):
            (stream_dir / "checkpoint/commits" / commit_file).unlink()
        pq.write_table(source_table[:chunk_size], landing_dir / "2.parquet")
        restarted_processor = processor_class(spark, str(stream_dir), *args)
        restarted_processor.catch_up(stream_df)
        return restarted_processor

    return run_with_restart


def test_panel_stream_recovers_after_crash(awkward_dir, interrupted):
    panel_df = interrupted("mask_survey", PanelStream).read()
    assert_same_rows(panel_df, run_named_statement(awkward_dir, "stream_survey_panel"))


def test_export_stream_recovers_after_crash(awkward_dir, interrupted):
    processor = interrupted("report_files", ExportStream)
    load_result = processor.loaded()
    assert_same_rows(
        processor.read(), run_named_statement(awkward_dir, "stream_report_files")
    )
    rejected_df = load_result.rejected.drop("file_name")
    assert_same_rows(
        rejected_df, run_named_statement(awkward_dir, "rejected_report_lines")
    )
    accepted_df = load_result.accepted.drop("file_id", "line_no")
    assert_same_rows(accepted_df, run_named_statement(awkward_dir, "load_report_files"))


def test_export_stream_ingests_files_from_directory(spark, awkward_dir, tmp_path):
    stream_df = read_export_stream(
        spark, write_export_files(awkward_dir, "report_files", tmp_path)
    )
    (empty_file,) = (
        file for file in tmp_path.glob("*/*.csv") if not file.stat().st_size
    )
    ingestion_log_df = ExportStream(spark, str(tmp_path / "stream")).catch_up(stream_df)
    expected = run_named_statement(awkward_dir, "stream_report_files").drop_columns(
        "file_id"
    )
    is_non_empty = pc.field("file_name") != empty_file.name
    assert_same_rows(ingestion_log_df.drop("file_id"), expected.filter(is_non_empty))


def test_enrichment_stream_recovers_after_crash(spark, awkward_dir, interrupted):
    processor = interrupted(
        "report_updates", EnrichmentStream, read_panel(spark, awkward_dir)
    )
    assert_same_rows(
        processor.read(), run_named_statement(awkward_dir, "stream_enrich_updates")
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upsert_stream_recovers_after_crash(spark, awkward_dir, interrupted):
    processor = interrupted(
        "report_updates", UpsertStream, read_reports(spark, awkward_dir)
    )
    assert_same_rows(
        processor.read(), run_named_statement(awkward_dir, "stream_upsert_reports")
    )


def test_scoring_stream_recovers_after_crash(spark, awkward_dir, interrupted):
    run = latest_run(read_runs(spark, awkward_dir))
    panel = read_panel(spark, awkward_dir)
    processor = interrupted("case_reports", ScoringStream, run, panel)
    assert_same_rows(
        processor.read(), predict_with_latest_run(spark, awkward_dir), tolerance=0
    )


def test_scaler_stream_recovers_after_crash(awkward_dir, interrupted):
    statistics_df = interrupted("case_reports", ScalerStream).read()
    assert_same_rows(
        statistics_df, run_named_statement(awkward_dir, "stream_scaler_statistics")
    )


def test_multi_file_table_is_replayed_without_staging(spark, awkward_dir, tmp_path):
    read_reports(spark, awkward_dir).repartition(6).write.parquet(
        str(tmp_path / "reports")
    )
    processor = ScalerStream(spark, str(tmp_path / "stream"))
    statistics_df = processor.replay(str(tmp_path / "reports"))
    assert_same_rows(
        statistics_df, run_named_statement(awkward_dir, "stream_scaler_statistics")
    )
    assert len(processor.table("statistics").versions()) == 3
    assert not processor.table("deliveries").versions()


def test_running_score_stream_recovers_after_crash(spark, awkward_dir, interrupted):
    actuals_df = read_reports(spark, awkward_dir).select("row_id", actual())
    scores_df = interrupted("prediction_log", RunningScoreStream, actuals_df).read()
    assert_same_rows(scores_df, run_named_statement(awkward_dir, "stream_running_r2"))


def test_online_training_stores_one_run_per_batch(spark, awkward_dir, interrupted):
    parent_run = latest_run(read_runs(spark, awkward_dir))
    panel = read_panel(spark, awkward_dir)
    processor = interrupted(
        "report_updates", OnlineTrainingStream, parent_run, 100, panel
    )
    training_log = sorted(processor.read().collect())
    updates_pdf = run_named_statement(awkward_dir, "timed_updates").to_pandas()
    trainable_pdf = updates_pdf.dropna(subset=["country_name", "report_day"])
    assert [row[:3] for row in training_log] == [
        (0, 7, 100),
        (1, 100, 101),
        (2, 101, 102),
    ]
    assert sum(row.n_updates for row in training_log) == len(updates_pdf)
    model_date_keys = processor.store.latest("my_experiment").model.date_keys
    update_date_keys = trainable_pdf.report_day.map(key_of_day)
    recent_date_keys = [
        max(parent_run.model.date_keys),
        *model_date_keys[len(parent_run.model.date_keys) :],
    ]
    assert (
        recent_date_keys == sorted(recent_date_keys)
        and recent_date_keys[-1] >= update_date_keys.max()
    )
    assert (
        sum(row.n_trained for row in training_log)
        == update_date_keys.isin(model_date_keys).sum()
        > 0
    )
    assert processor.store.runs().count() == 3
    # Each of these small batches takes one optimiser step, and optimiser state is never reset.
    optimiser_states = processor.table("optimiser").read_all().collect()
    assert sorted(state.steps for state in optimiser_states) == [1, 2, 3]

    countries = processor.store.latest("my_experiment").model.countries
    assert countries[: len(parent_run.model.countries)] == parent_run.model.countries
    assert "newland" in countries


def test_online_training_reduces_rmse_and_is_idempotent(spark, medium_dir, tmp_path):
    training_log = stream_online_training(spark, medium_dir, tmp_path).collect()
    assert len(training_log) == 3
    assert all(row.rmse_after < row.rmse_before for row in training_log)
    assert_same_rows(stream_online_training(spark, medium_dir, tmp_path), training_log)
