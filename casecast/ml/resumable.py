"""Training that checkpoints its state after each epoch and resumes after an interruption."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from casecast.ml.learner import Learner, Schedule
from casecast.ml.network import Scaler
from casecast.ml.regressor import Regressor
from casecast.ml.scaling import summarise
from casecast.ml.training import Design, Examples, advance, as_regressor
from casecast.sources.tables import create_literal_df
from casecast.storage.versioned import VersionedTable

_STATE_SCHEMA = """
    epoch int, attempt int, n_train bigint, settings string,
    means array<double>, scales array<double>, target_mean double, target_scale double,
    sizes array<int>, state array<array<double>>, steps double, losses array<double>
"""


class ResumableTraining:
    """A training job whose checkpoint for epoch k is version k of the table at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        design: Design,
        schedule: Schedule = Schedule(),
    ):
        self._states = VersionedTable(spark, path)
        self._design = design
        self._schedule = schedule

    def run(self, examples: Examples, stop_after: int | None = None) -> Regressor:
        """Train from the latest complete checkpoint to the final epoch, or to ``stop_after``.

        The result matches an uninterrupted run. Partially written checkpoints are ignored, and a
        checkpoint with different settings or a different row count raises ``ValueError``.
        """
        if self._states.versions():
            n_rows = examples.rows.count()
            learner, attempt = self._load(n_rows)
        else:
            inputs = self._design.inputs
            summary = summarise(
                examples.rows, [*inputs.numeric, examples.target], inputs.positions
            )
            learner = self._design.learner(
                summary, examples.target, self._schedule.seed
            )
            n_rows, attempt = summary.n_rows, 0
        schedule = self._schedule
        if stop_after is not None:
            schedule = replace(schedule, epochs=min(stop_after, schedule.epochs))
        for updated_learner in advance(learner, examples, n_rows, schedule):
            self._store(updated_learner, attempt + 1, n_rows)
            learner = updated_learner
        return as_regressor(learner)

    def history(self) -> DataFrame:
        """Return one row per completed ``epoch`` with its ``attempt``, ``n_train`` and ``loss``."""
        if self._states.versions():
            checkpoints = self._states.read_all()
        else:
            checkpoints = create_literal_df(self._states.spark, [], _STATE_SCHEMA)
        return checkpoints.selectExpr(
            "epoch", "attempt", "n_train", "element_at(losses, -1) AS loss"
        )

    def _settings(self) -> str:
        """Serialise the settings that must match across attempts. The epoch count may increase."""
        return repr((self._design, replace(self._schedule, epochs=0)))

    def _store(self, learner: Learner, attempt: int, n_rows: int) -> None:
        epoch = len(learner.losses)
        checkpoint = (
            epoch,
            attempt,
            n_rows,
            self._settings(),
            learner.scaler.means.tolist(),
            learner.scaler.scales.tolist(),
            learner.target_mean,
            learner.target_scale,
            learner.sizes,
            learner.state.tolist(),
            learner.steps,
            learner.losses,
        )
        self._states.write(
            create_literal_df(self._states.spark, [checkpoint], _STATE_SCHEMA), epoch
        )

    def _load(self, n_rows: int) -> tuple[Learner, int]:
        checkpoint = self._states.read().first()
        if (checkpoint.settings, checkpoint.n_train) != (self._settings(), n_rows):
            raise ValueError(
                f"{self._states.path} holds a training with other settings or rows"
            )
        learner = Learner(
            Scaler(
                self._design.inputs,
                np.array(checkpoint.means),
                np.array(checkpoint.scales),
            ),
            checkpoint.target_mean,
            checkpoint.target_scale,
            tuple(checkpoint.sizes),
            np.array(checkpoint.state),
            checkpoint.steps,
            tuple(checkpoint.losses),
        )
        return learner, checkpoint.attempt
