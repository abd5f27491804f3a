"""NumPy reference implementation of model inference, independent of the library's model code."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.support import run_named_statement


def read_stored_runs(data_dir) -> list[dict]:
    runs = pq.read_table(f"{data_dir}/model_runs.parquet").to_pylist()
    return [run for run in runs if run["stored_model"]]


def latest(data_dir, experiment="my_experiment") -> dict:
    experiment_runs = [
        run for run in read_stored_runs(data_dir) if run["experiment"] == experiment
    ]
    return max(experiment_runs, key=lambda run: (run["started_at"], run["run_id"]))


def read_prepared_reports(data_dir) -> pd.DataFrame:
    return (
        run_named_statement(data_dir, "prepared_reports")
        .to_pandas()
        .sort_values("row_id", ignore_index=True)
    )


def scale_inputs(model: dict, reports: pd.DataFrame, **overrides) -> np.ndarray:
    """Return the scaled feature matrix, with NaN for out-of-vocabulary labels."""
    date_keys = [day and day.strftime("%Y%m%d") for day in reports.report_day]
    reports = reports.assign(
        country_label=[
            _vocabulary_index(name, model["countries"]) for name in reports.country_name
        ],
        date_label=[_vocabulary_index(key, model["date_keys"]) for key in date_keys],
    ).assign(**overrides)
    return np.column_stack(
        [
            (reports[spec["name"]] - spec["mean"]) / spec["scale"]
            for spec in model["inputs"]
        ]
    )


def forward(layers: list[dict], activations: np.ndarray) -> np.ndarray:
    """Run the forward pass. Accepts complex inputs for complex-step differentiation."""
    for depth, layer in enumerate(layers):
        if depth:
            activations = activations * (activations.real > 0)
        activations = activations @ np.array(layer["weights"]) + np.array(layer["bias"])
    return activations[:, 0]


def predict(run: dict, reports: pd.DataFrame, **overrides) -> np.ndarray:
    model = run["stored_model"]
    return forward(model["layers"], scale_inputs(model, reports, **overrides))


def _vocabulary_index(value, vocabulary):
    return vocabulary.index(value) if value in vocabulary else np.nan
