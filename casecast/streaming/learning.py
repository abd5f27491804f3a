"""Online training of a stored network on a stream of report updates."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from casecast.functions.errors import ErrorMetrics
from casecast.ml.learner import Learner, Schedule
from casecast.ml.regressor import Regressor, with_predictions
from casecast.ml.runs import DEFAULT_EXPERIMENT, Run, RunStore, latest_run, next_run_id
from casecast.ml.training import Examples, as_regressor, train_further
from casecast.operators.features import Labels, with_filled_mask
from casecast.operators.reports import with_report_day
from casecast.plans.inputs import read_panel, read_runs
from casecast.schema import NUMERIC_COLUMNS, TARGET
from casecast.sources.tables import create_literal_df, table_path
from casecast.storage.workspace import checkpoint, resolve_output_dir
from casecast.streaming.base import StreamProcessor

# One epoch per batch at a low learning rate, to adapt to new data without catastrophic forgetting.
SCHEDULE = Schedule(epochs=1, learning_rate=0.0005)

LEDGER_SCHEMA = """
    batch_id bigint, parent_run_id bigint, run_id bigint, n_updates bigint, n_trained bigint,
    rmse_before double, rmse_after double
"""
_OPTIMISER_SCHEMA = "moments array<array<double>>, steps double"
_UPDATE_KEY = ("update_id",)


class OnlineTrainingStream(StreamProcessor):
    """Trains on each batch of updates and saves the model as a new run of the experiment.

    Updates are deduplicated, so each is trained on only once. New countries and days are appended
    to the model's vocabularies, while its scaler stays fixed. The ledger records the run that each
    batch produced; ``rmse_before`` is the out-of-sample error before training on the batch.
    Adam's moments are also persisted, and carried over between batches and across restarts.
    """

    remembers_keys = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        first_parent: Run,
        first_run_id: int,
        panel: DataFrame,
        experiment: str = DEFAULT_EXPERIMENT,
    ):
        super().__init__(spark, folder)
        self.store = RunStore(spark, f"{folder}/store")
        self._first_parent = first_parent
        self._first_run_id = first_run_id
        self._panel = panel
        self._experiment = experiment

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        columns = [*_UPDATE_KEY, "country_name", "report_day", *NUMERIC_COLUMNS]
        updates_df = (
            with_report_day(stream_df).select(*columns).dropDuplicates(_UPDATE_KEY)
        )
        enriched_df = with_filled_mask(updates_df, self._panel)
        return enriched_df.writeStream.foreachBatch(self._learn)

    def read(self) -> DataFrame:
        return self.table("ledger").read_all()

    def _learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Train on a batch. Parent and run ids come from the ledger, so replays are idempotent."""
        updates_df = checkpoint(batch_df)
        parent_run, run_id = self._lineage(batch_id)
        model = parent_run.model.knowing(Labels.fit(updates_df))
        train_df = model.encode(updates_df).filter(model.can_score())
        examples = Examples(train_df, _UPDATE_KEY, TARGET)
        n_trained = train_df.count()
        initial_learner = self._learner(model.regressor, batch_id)
        learner = train_further(initial_learner, examples, n_trained, SCHEDULE)
        tuned_regressor = as_regressor(learner)
        predictions_df = with_predictions(
            train_df, {"before": model.regressor, "after": tuned_regressor}
        )
        rmse_df = predictions_df.agg(
            ErrorMetrics(TARGET, "before").rmse(), ErrorMetrics(TARGET, "after").rmse()
        )
        entry = (
            batch_id,
            parent_run.run_id,
            run_id,
            updates_df.count(),
            n_trained,
            *rmse_df.first(),
        )
        self.store.save(
            replace(model, regressor=tuned_regressor), self._experiment, run_id
        )
        self._store_optimiser(learner, batch_id)
        self.table("ledger").write(
            create_literal_df(self.spark, [entry], LEDGER_SCHEMA), batch_id
        )

    def _learner(self, regressor: Regressor, batch_id: int) -> Learner:
        """Create a learner, restoring the previous batch's optimiser state if available."""
        learner = Learner.start(regressor.scaler, regressor.network)
        state_dir = self.table("optimiser").versions().get(batch_id - 1)
        if state_dir is None:
            return learner
        moments, steps = self.spark.read.parquet(state_dir).first()
        return replace(
            learner, state=np.vstack([learner.state[0], moments]), steps=steps
        )

    def _store_optimiser(self, learner: Learner, batch_id: int) -> None:
        state = [(learner.state[1:].tolist(), learner.steps)]
        state_df = create_literal_df(self.spark, state, _OPTIMISER_SCHEMA)
        self.table("optimiser").write(state_df, batch_id)

    def _lineage(self, batch_id: int) -> tuple[Run, int]:
        if batch_id == 0:
            return self._first_parent, self._first_run_id
        parent_id = self.table("ledger").read(batch_id - 1).first().run_id
        return Run(parent_id, self.store.load(parent_id)), parent_id + 1


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Fine-tune the latest stored network on incoming updates, saving one new run per batch."""
    runs = read_runs(spark, data_dir)
    parent_run = latest_run(runs, experiment)
    if parent_run is None:
        return create_literal_df(spark, [], LEDGER_SCHEMA)
    output_dir = resolve_output_dir(spark, output, "learning-stream")
    panel_df = read_panel(spark, data_dir)
    processor = OnlineTrainingStream(
        spark, output_dir, parent_run, next_run_id(runs), panel_df, experiment
    )
    return processor.replay(table_path(data_dir, "report_updates"))
