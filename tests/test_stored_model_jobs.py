"""Tests comparing jobs that apply stored models with a brute-force reference implementation."""

import numpy as np
import pytest
from casecast.plans import stored_runs
from casecast.streaming.monitoring import stream_score_reports
from tests import brute_force
from tests.support import assert_same_rows, r2


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def score_rows(data_dir, experiment="my_experiment"):
    run = brute_force.latest(data_dir, experiment)
    reports_pdf = brute_force.read_prepared_reports(data_dir)
    return run, reports_pdf.assign(prediction=brute_force.predict(run, reports_pdf))


def expected_predictions(data_dir, experiment="my_experiment"):
    run, scored_pdf = score_rows(data_dir, experiment)
    return [
        (row_id, run["run_id"], actual, None if np.isnan(prediction) else prediction)
        for row_id, actual, prediction in zip(
            scored_pdf.row_id, scored_pdf.new_confirmed, scored_pdf.prediction
        )
    ]


def compute_regression_metrics(actual, prediction):
    """Return bias, MAE, RMSE and R2, with None for undefined metrics."""
    if not len(actual):
        return None, None, None, None
    error = np.asarray(prediction - actual)
    r2_score = r2(actual, prediction) if len(set(actual)) > 1 else None
    return (
        float(error.mean()),
        float(abs(error).mean()),
        float((error**2).mean() ** 0.5),
        r2_score,
    )


@pytest.mark.parametrize(
    "job", [stored_runs.predict_with_latest_run, stream_score_reports]
)
def test_latest_run_predictions(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), expected_predictions(data_dir))


@pytest.mark.parametrize("experiment", ["My_Experiment", "trials/one"])
def test_prediction_requires_only_features_used_by_model(
    spark, awkward_dir, experiment
):
    result_df = stored_runs.predict_with_latest_run(spark, awkward_dir, experiment)
    assert_same_rows(result_df, expected_predictions(awkward_dir, experiment))


def test_errors_by_country(spark, data_dir):
    _, scored_pdf = score_rows(data_dir)
    expected = []
    for country, country_pdf in scored_pdf.groupby(scored_pdf.country_name.fillna("")):
        valid_pdf = country_pdf.dropna(subset="prediction")
        metrics = compute_regression_metrics(
            valid_pdf.new_confirmed, valid_pdf.prediction
        )
        expected.append(
            (country, len(valid_pdf), len(country_pdf) - len(valid_pdf), *metrics)
        )
    assert_same_rows(stored_runs.errors_by_country(spark, data_dir), expected)


def test_input_importance(spark, data_dir):
    run, scored_pdf = score_rows(data_dir)
    test_pdf = scored_pdf[scored_pdf.is_test].dropna(subset="prediction")
    expected = [
        (
            feature["name"],
            len(test_pdf),
            r2(test_pdf.new_confirmed, test_pdf.prediction),
            r2(
                test_pdf.new_confirmed,
                brute_force.predict(
                    run, test_pdf, **{feature["name"]: feature["mean"]}
                ),
            ),
        )
        for feature in run["stored_model"]["inputs"]
    ]
    assert_same_rows(stored_runs.input_importance(spark, data_dir), expected)


def test_mask_scenarios(spark, data_dir):
    run, scored_pdf = score_rows(data_dir)
    expected = [
        (
            country,
            mask_percent,
            len(country_pdf),
            float(country_pdf.prediction.mean()),
            float(
                brute_force.predict(
                    run, country_pdf, percent_wearing_mask=mask_percent
                ).mean()
            ),
        )
        for country, country_pdf in scored_pdf.dropna(subset="prediction").groupby(
            "country_name"
        )
        for mask_percent in (0, 25, 50, 75, 100)
    ]
    assert_same_rows(stored_runs.mask_scenario_predictions(spark, data_dir), expected)


def test_stored_runs_are_ranked_on_common_rows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(stored_runs, "MODELS_PER_PASS", 4)
    runs = brute_force.read_stored_runs(data_dir)
    reports_pdf = brute_force.read_prepared_reports(data_dir)
    is_scorable = np.isfinite(
        [brute_force.predict(run, reports_pdf) for run in runs]
    ).all(axis=0)
    common_pdf = reports_pdf[reports_pdf.is_test & is_scorable]
    run_metrics = []
    for run in runs:
        _, mae, rmse, r2_score = compute_regression_metrics(
            common_pdf.new_confirmed, brute_force.predict(run, common_pdf)
        )
        run_metrics.append(
            (run["run_id"], run["experiment"], len(common_pdf), rmse, mae, r2_score)
        )
    run_metrics.sort(key=lambda metrics: metrics[3])
    expected = [(*metrics, rank) for rank, metrics in enumerate(run_metrics, start=1)]
    assert len(common_pdf) > 10
    assert_same_rows(stored_runs.compare_stored_runs(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        stored_runs.predict_with_latest_run,
        stored_runs.errors_by_country,
        stored_runs.input_importance,
        stored_runs.mask_scenario_predictions,
    ],
)
def test_missing_model_returns_empty_result_with_same_schema(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir, experiment="MY_EXPERIMENT")
    assert result_df.count() == 0
    assert result_df.dtypes == job(spark, awkward_dir).dtypes
