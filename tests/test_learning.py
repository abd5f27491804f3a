"""Tests for the neural network's forward pass, gradients and feature scaling."""

import math
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from casecast.ml.network import InputSpec, Network, Scaler, predict
from casecast.ml.regressor import Regressor
from casecast.ml.scaling import summarise
from casecast.operators.sampling import (
    filter_test_rows,
    split_by_chance,
    filter_train_rows,
)
from casecast.sources.tables import create_literal_df
from tests.support import r2

INPUTS = InputSpec(("a", "b"))


@pytest.fixture
def grid(spark):
    """Return ``y = |a| + |b|`` over a symmetric grid, which no linear model can fit."""
    feature_exprs = ["id % 101 / 50 - 1 AS a", "id DIV 101 / 50 - 1 AS b"]
    points_df = spark.range(101 * 101).selectExpr("id", *feature_exprs)
    return split_by_chance(points_df.withColumn("y", F.abs("a") + F.abs("b")), ["id"])


def spy_on(target, name):
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


def test_fixed_weights_give_expected_predictions(spark):
    network = Network.from_layers([([[1, 1], [-1, 1]], [0, -1]), ([[2], [-1]], [0.5])])
    df = create_literal_df(
        spark, [(1, 3), (2, 0), (0, 0), (None, 1)], "b int, a double"
    )
    scored_df = Regressor(Scaler.identity(INPUTS), network).transform(df)
    assert [row.prediction for row in scored_df.collect()] == [1.5, -0.5, 0.5, None]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = (3, 4, 2, 1)
    parameters = rng.normal(size=29)
    inputs = rng.normal(size=(20, 3))
    targets = rng.normal(size=20)

    def compute_loss(weights):
        return Network(sizes, weights).loss_and_gradient(inputs, targets)[0]

    steps = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    _, gradient = Network(sizes, parameters).loss_and_gradient(inputs, targets)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_batch_predictions_match_single_row_predictions():
    input_spec = InputSpec(tuple("abcdefghijklm"))
    model = Scaler.identity(input_spec), Network.initial(
        input_spec, (100, 50, 25, 10, 5), seed=1
    )
    values = np.random.default_rng(0).normal(size=(1000, 13))
    single_row_predictions = [
        predict(*model, values[[i]])[0] for i in range(len(values))
    ]
    assert predict(*model, values).tolist() == single_row_predictions


def test_indicator_scaling_matches_dense_columns(spark):
    rows = [(1.0, 0, 2), (2.0, 1, 2), (4.0, None, 2), (9.0, 1, 2)]
    input_spec = InputSpec(("x",), ("p", "q"), ("first", "second", "always", "never"))
    summary = summarise(
        create_literal_df(spark, rows, "x double, p int, q int"), ["x"], ["p", "q"]
    )
    dense = np.array(
        [[1, 1, 0, 1, 0], [2, 0, 1, 1, 0], [4, 0, 0, 1, 0], [9, 0, 1, 1, 0]]
    )
    expected = (dense - dense.mean(axis=0)) / np.where(
        dense.std(axis=0), dense.std(axis=0), 1
    )
    scaler = summary.scaler(input_spec)
    values = np.array(rows, float)
    scaled = np.hstack(
        [scaler.standardise(values), scaler.indicators(values).times(np.eye(4)).T]
    )
    assert scaled == pytest.approx(expected)


@pytest.mark.parametrize("sizes, n_parameters", [((6, 1), 7), ((6, 4, 2, 1), 41)])
def test_sparse_indicators_match_dense_outputs_and_gradients(sizes, n_parameters):
    rng = np.random.default_rng(0)
    input_spec = InputSpec(("x",), ("p", "q"), tuple("abcde"))
    scaler = Scaler(input_spec, rng.random(6), 0.5 + rng.random(6))
    values = np.column_stack(
        [rng.normal(size=30), rng.choice([0, 1, np.nan], 30), rng.choice([2, 3], 30)]
    )
    one_hot = (values[:, 1:, None] == np.arange(5)).any(axis=1)
    dense = (np.column_stack([values[:, 0], one_hot]) - scaler.means) / scaler.scales
    network = Network(sizes, rng.normal(0.3, size=n_parameters))
    targets = rng.normal(size=30)
    assert predict(scaler, network, values) == pytest.approx(network.outputs(dense))
    numeric = scaler.standardise(values)
    indicators = scaler.indicators(values)
    sparse_result = np.hstack(network.loss_and_gradient(numeric, targets, indicators))
    assert sparse_result == pytest.approx(
        np.hstack(network.loss_and_gradient(dense, targets))
    )
