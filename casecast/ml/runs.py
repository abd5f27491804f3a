"""Experiment and run tracking, backed by Parquet tables in any shared directory."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    concat,
    desc,
    explode,
    flatten,
    lead,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from casecast.functions.times import date_key
from casecast.ml.stored import STORED_MODEL_TYPE, StoredModel
from casecast.operators.joins import materialise_lookup
from casecast.schema import LABELS
from casecast.sources.tables import create_literal_df
from casecast.storage.versioned import VersionedTable

DEFAULT_EXPERIMENT = "my_experiment"

RUN_SCHEMA = f"""
    run_id bigint, experiment string, started_at timestamp_ntz, run_status string,
    stored_model {STORED_MODEL_TYPE}
"""
_RUN_ORDER = ("started_at", "run_id")


@dataclass(frozen=True)
class Run:
    """A run's id and its loaded model."""

    run_id: int
    model: StoredModel


def filter_runs_with_models(runs: DataFrame) -> DataFrame:
    """Return the runs whose model was stored and has not been purged."""
    return runs.filter(col("stored_model").isNotNull())


def load_runs(runs: DataFrame) -> list[Run]:
    """Collect runs to the driver and load their models. The number of runs must be bounded."""
    rows = filter_runs_with_models(runs).select("run_id", "stored_model").collect()
    return [Run(run_id, StoredModel.from_struct(model)) for run_id, model in rows]


def latest_run(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> Run | None:
    """Return the experiment's last started run that has a model, breaking ties by highest id."""
    candidates = filter_runs_with_models(runs).filter(col("experiment") == experiment)
    latest = candidates.orderBy(*map(desc, _RUN_ORDER)).first()
    return latest and Run(latest.run_id, StoredModel.from_struct(latest.stored_model))


def next_run_id(*run_tables: DataFrame) -> int:
    """Return the highest run id across the given tables plus one."""
    return 1 + max(runs.agg(F.max("run_id")).first()[0] or 0 for runs in run_tables)


def filter_encodable_reports(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep reports whose country and day can be label-encoded by every stored model using them."""
    models = filter_runs_with_models(runs).select("stored_model.*")
    join_keys = {"countries": col("country_name"), "date_keys": date_key("report_day")}
    for label, (vocab_col, join_key) in zip(LABELS, join_keys.items()):
        models_using_label = models.filter(array_contains("inputs.name", label))
        if n_models := models_using_label.count():
            vocab_entries = models_using_label.select(
                explode(array_distinct(vocab_col)).alias("_known")
            )
            shared_vocab = (
                vocab_entries.groupBy("_known").count().filter(col("count") == n_models)
            )
            reports = reports.join(
                materialise_lookup(shared_vocab), join_key == col("_known"), "semi"
            )
    return reports


def describe_runs(runs: DataFrame) -> DataFrame:
    """Return each stored run's sequence number in its experiment, network shape and L2 norm."""
    layers = col("stored_model.layers")
    layer_sizes = transform(layers, lambda layer: size(layer.bias).cast("string"))
    layer_params = transform(
        layers, lambda layer: concat(flatten(layer.weights), layer.bias)
    )
    params = flatten(layer_params)
    sum_of_squares = aggregate(params, lit(0.0), lambda acc, x: acc + x * x)
    model_stats = filter_runs_with_models(runs).select(
        "run_id",
        "experiment",
        "started_at",
        size("stored_model.inputs").alias("n_inputs"),
        array_join(layer_sizes, ",").alias("layer_sizes"),
        size(params).cast("bigint").alias("n_parameters"),
        sqrt(sum_of_squares).alias("parameter_norm"),
    )
    experiment_window = Window.partitionBy("experiment").orderBy(*_RUN_ORDER)
    return model_stats.select(
        "run_id",
        "experiment",
        row_number().over(experiment_window).alias("run_seq"),
        lead("run_id").over(experiment_window).isNull().alias("is_latest"),
        "n_inputs",
        "layer_sizes",
        "n_parameters",
        "parameter_norm",
    )


class RunStore:
    """Append-only run store. A run and its model share one row, so they are saved atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._runs = VersionedTable(spark, f"{path}/runs")
        self._experiments = VersionedTable(spark, f"{path}/experiments")

    def create_experiment(self, name: str) -> None:
        """Register an experiment before its first run."""
        self._experiments.write(
            create_literal_df(self._spark, [(name,)], "experiment string")
        )

    def experiments(self) -> DataFrame:
        """Return each distinct ``experiment`` that was registered or has a run."""
        names = self.runs().select("experiment")
        if self._experiments.versions():
            names = names.union(self._experiments.read_all())
        return names.distinct()

    def runs(self) -> DataFrame:
        """Return all stored runs."""
        if self._runs.versions():
            return self._runs.read_all()
        return create_literal_df(self._spark, [], RUN_SCHEMA)

    def publish(self, runs: DataFrame) -> None:
        """Append the runs that have a model, skipping run ids already in the store."""
        existing_runs = self.runs()
        new_runs = filter_runs_with_models(runs).join(
            existing_runs.select("run_id"), "run_id", "left_anti"
        )
        if not new_runs.isEmpty():
            self._runs.write(new_runs.to(existing_runs.schema))

    def save(
        self, model: StoredModel, experiment: str, run_id: int | None = None
    ) -> int:
        """Save a model as the experiment's latest run and return the run id.

        Saving with an existing run id is a no-op.
        """
        start_in_experiment = when(col("experiment") == experiment, col("started_at"))
        last_id, last_start, run_exists = (
            self.runs()
            .agg(
                F.max("run_id"),
                F.max(start_in_experiment),
                bool_or(col("run_id") == run_id),
            )
            .first()
        )
        if run_id is None:
            run_id = (last_id or 0) + 1
        if not run_exists:
            now = datetime.now(UTC).replace(tzinfo=None)
            run = (
                run_id,
                experiment,
                max(now, last_start or now),
                "FINISHED",
                model.to_struct(),
            )
            self._runs.write(create_literal_df(self._spark, [run], RUN_SCHEMA))
        return run_id

    def load(self, run_id: int) -> StoredModel:
        """Load the model for the given run id."""
        matches = load_runs(self.runs().filter(col("run_id") == run_id))
        if not matches:
            raise KeyError(f"the store has no run {run_id}")
        return matches[0].model

    def latest(self, experiment: str) -> Run | None:
        """Return the experiment's latest run, or None if it has no runs."""
        return latest_run(self.runs(), experiment)
