"""Jobs that publish stored models, run batch inference on the reports and evaluate the results."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from casecast.functions.errors import ErrorMetrics
from casecast.ml.regressor import Regressor, with_predictions
from casecast.ml.runs import (
    DEFAULT_EXPERIMENT,
    Run,
    RunStore,
    describe_runs,
    filter_encodable_reports,
    latest_run,
    load_runs,
    filter_runs_with_models,
)
from casecast.operators.features import POSITION_COLUMNS
from casecast.operators.reports import ROW_KEY, actual, country_or_empty
from casecast.operators.sampling import filter_test_rows, split_stable
from casecast.plans.inputs import read_numeric_reports, read_runs
from casecast.schema import LABELS, MASK, TARGET
from casecast.sources.tables import create_literal_df
from casecast.storage.workspace import checkpoint, resolve_output_dir

MASK_LEVELS = (0, 25, 50, 75, 100)
PREDICTION_SCHEMA = "row_id bigint, run_id bigint, actual double, prediction double"

# Number of models held in memory and applied in a single pass over the data.
MODELS_PER_PASS = 16


def publish_stored_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the runs that have a model to a run store and summarise the stored runs."""
    store = RunStore(spark, resolve_output_dir(spark, output, "run-store"))
    store.publish(read_runs(spark, data_dir))
    return describe_runs(store.runs())


def predictions(run: Run, numeric: DataFrame, *kept: Column) -> DataFrame:
    """Return a run's prediction for each numeric report (null if a required label is missing)."""
    predictions_df = run.model.regressor.transform(run.model.encode(numeric))
    run_id = lit(run.run_id).cast("bigint").alias("run_id")
    return predictions_df.select("row_id", run_id, actual(), "prediction", *kept)


def predict_with_latest_run(
    spark: SparkSession,
    data_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    store: str | None = None,
) -> DataFrame:
    """Predict every report's new cases with the experiment's latest stored model."""
    run = latest_run(read_runs(spark, data_dir, store), experiment)
    if run is None:
        return create_literal_df(spark, [], PREDICTION_SCHEMA)
    return predictions(run, read_numeric_reports(spark, data_dir))


def errors_by_country(
    spark: SparkSession,
    data_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    store: str | None = None,
) -> DataFrame:
    """Compute the latest model's error metrics and unscored report count by country."""
    run = latest_run(read_runs(spark, data_dir, store), experiment)
    if run is None:
        predictions_df = create_literal_df(
            spark, [], f"{PREDICTION_SCHEMA}, country string"
        )
    else:
        predictions_df = predictions(
            run, read_numeric_reports(spark, data_dir), country_or_empty()
        )
    metrics = ErrorMetrics()
    return predictions_df.groupBy("country").agg(
        metrics.count().alias("n_scored"),
        count_if(isnull("prediction")).alias("n_unscored"),
        metrics.bias(),
        metrics.mae(),
        metrics.rmse(),
        metrics.r2(),
    )


def input_importance(
    spark: SparkSession,
    data_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    store: str | None = None,
) -> DataFrame:
    """Measure how the latest model's test R2 changes when each feature is replaced by its mean."""
    run = latest_run(read_runs(spark, data_dir, store), experiment)
    if run is None:
        schema = "feature string, n_rows bigint, r2_full double, r2_without double"
        return create_literal_df(spark, [], schema)
    model = run.model
    scorable_df = model.encode(_read_test_reports(spark, data_dir)).filter(
        model.can_score()
    )
    test_df = checkpoint(scorable_df.select(TARGET, *model.inputs.columns))
    feature_batches = batched(enumerate(model.inputs.names), MODELS_PER_PASS)
    scores = (
        _score_feature_ablations(model.regressor, dict(inputs), test_df)
        for inputs in feature_batches
    )
    return reduce(DataFrame.union, scores)


def mask_scenario_predictions(
    spark: SparkSession,
    data_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    store: str | None = None,
) -> DataFrame:
    """Compute each country's mean prediction with mask wearing fixed at each of ``MASK_LEVELS``."""
    run = latest_run(read_runs(spark, data_dir, store), experiment)
    if run is None:
        base_schema = "country_name string, mask_level int, n_rows bigint"
        return create_literal_df(
            spark, [], f"{base_schema}, mean_prediction double, mean_at_level double"
        )
    model, regressor = run.model, run.model.regressor
    scenarios = [
        struct(
            lit(level).alias("mask_level"),
            count("*").alias("n_rows"),
            avg("prediction").alias("mean_prediction"),
            avg(f"at_{level}").alias("mean_at_level"),
        )
        for level in MASK_LEVELS
    ]
    scenario_models = {
        f"at_{level}": regressor.reading({MASK: f"mask_{level}"})
        for level in MASK_LEVELS
    }
    scenario_df = (
        model.encode(read_numeric_reports(spark, data_dir))
        .filter(model.can_score() & isnotnull("country_name"))
        .withColumns({f"mask_{level}": lit(level) for level in MASK_LEVELS})
    )
    return (
        with_predictions(scenario_df, {"prediction": regressor, **scenario_models})
        .groupBy("country_name")
        .agg(array(*scenarios).alias("scenarios"))
        .select("country_name", inline("scenarios"))
    )


def compare_stored_runs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rank the stored models by RMSE on the test reports that all of them can score."""
    runs = filter_runs_with_models(read_runs(spark, data_dir, store))
    common_test_df = filter_encodable_reports(_read_test_reports(spark, data_dir), runs)
    experiments = dict(runs.select("run_id", "experiment").collect())
    scores = []
    for run_ids in batched(experiments, MODELS_PER_PASS):
        scores += _score_runs(
            load_runs(runs.filter(col("run_id").isin(*run_ids))), common_test_df
        )
    scores.sort(key=lambda score: (score.rmse or 0.0, score.run_id))
    ranking = [
        (run_id, experiments[run_id], *metrics, rank)
        for rank, (run_id, *metrics) in enumerate(scores, start=1)
    ]
    base_schema = "run_id bigint, experiment string, n_rows bigint, rmse double, mae double, r2 double"
    return create_literal_df(spark, ranking, f"{base_schema}, place int")


def _score_runs(runs: Sequence[Run], df: DataFrame) -> list:
    """Score several runs in one pass, encoding labels with each run's own vocabularies."""
    models, scores = {}, []
    for index, run in enumerate(runs):
        label_cols = [f"{label}_{index}" for label in LABELS]
        position_cols = [f"{position}_{index}" for position in POSITION_COLUMNS]
        encoder = run.model.labels(df.sparkSession)
        df = encoder.encode(df, label_cols)
        df = df.withColumns(dict(zip(position_cols, encoder.positions(label_cols))))
        column_mapping = dict(
            zip((*LABELS, *POSITION_COLUMNS), (*label_cols, *position_cols))
        )
        models[f"prediction_{index}"] = run.model.regressor.reading(column_mapping)
        metrics = ErrorMetrics(TARGET, f"prediction_{index}")
        run_id = lit(run.run_id).alias("run_id")
        scores.append(
            struct(run_id, metrics.count(), metrics.rmse(), metrics.mae(), metrics.r2())
        )
    return list(with_predictions(df, models).agg(*scores).first())


def _score_feature_ablations(
    regressor: Regressor, inputs: dict[int, str], df: DataFrame
) -> DataFrame:
    """Score the full model and each ablation in one pass. ``inputs`` maps feature index to name."""
    ablated_models = {f"without_{index}": regressor.ignoring(index) for index in inputs}
    baseline_metrics = [
        ErrorMetrics(TARGET).count(),
        ErrorMetrics(TARGET).r2().alias("r2_full"),
    ]
    scores = [
        struct(
            lit(name).alias("feature"),
            *baseline_metrics,
            ErrorMetrics(TARGET, prediction_col).r2().alias("r2_without"),
        )
        for name, prediction_col in zip(inputs.values(), ablated_models)
    ]
    predictions_df = with_predictions(df, {"prediction": regressor, **ablated_models})
    return predictions_df.agg(array(*scores).alias("scores")).select(inline("scores"))


def _read_test_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_test_rows(
        split_stable(read_numeric_reports(spark, data_dir), ROW_KEY)
    )
