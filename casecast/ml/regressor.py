"""Batch inference on DataFrames with a fitted scaler and network."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from casecast.functions.columns import column
from casecast.functions.errors import ErrorMetrics
from casecast.functions.python import apply_to_batches
from casecast.ml.network import Network, Scaler, predict


@dataclass(frozen=True, eq=False)
class Regressor:
    """Regression model for unscaled rows. ``losses`` holds the training loss per epoch."""

    scaler: Scaler
    network: Network
    losses: tuple[float, ...] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return with_predictions(df, {"prediction": self})

    def score(self, df: DataFrame, target: str) -> float | None:
        """Return the R2 score on ``df``, or None if the target is constant."""
        return self.transform(df).agg(ErrorMetrics(target).r2()).first()[0]

    def reading(self, column_mapping: Mapping[str, str]) -> "Regressor":
        """Return a copy of the model with its input columns renamed using ``column_mapping``."""
        spec = self.scaler.inputs
        numeric, positions = (
            tuple(column_mapping.get(name, name) for name in names)
            for names in (spec.numeric, spec.positions)
        )
        inputs = replace(spec, numeric=numeric, positions=positions)
        return replace(self, scaler=replace(self.scaler, inputs=inputs))

    def ignoring(self, input_index: int) -> "Regressor":
        """Return a copy of the model with one input ablated, as if it always equalled its mean."""
        network = Network(self.network.sizes, self.network.parameters.copy())
        network.matrices()[0][input_index] = 0
        return replace(self, network=network)


def with_predictions(df: DataFrame, models: Mapping[str, Regressor]) -> DataFrame:
    """Add one prediction column per model, named after its key in ``models``.

    Predictions are null for rows with a missing numeric input. Inputs are resolved by column name,
    and each column is sent to Python only once, even if several models use it.
    """
    components = {name: (model.scaler, model.network) for name, model in models.items()}
    input_cols = sorted(
        {name for scaler, _ in components.values() for name in scaler.inputs.columns}
    )

    def predict_all(*batch: pa.Array) -> pa.Array:
        columns = {
            name: array.to_numpy(zero_copy_only=False)
            for name, array in zip(input_cols, batch)
        }
        outputs = []
        for scaler, network in components.values():
            values = np.column_stack([columns[name] for name in scaler.inputs.columns])
            has_missing = np.isnan(values[:, : len(scaler.inputs.numeric)]).any(axis=1)
            outputs.append(pa.array(predict(scaler, network, values), mask=has_missing))
        return pa.StructArray.from_arrays(outputs, list(components))

    result_type = StructType([StructField(name, DoubleType()) for name in models])
    outputs = apply_to_batches(predict_all, result_type, *_as_doubles(input_cols))
    prediction_cols = {name: col("_outputs")[name] for name in models}
    return (
        df.withColumn("_outputs", outputs).withColumns(prediction_cols).drop("_outputs")
    )


def prediction_by_group(models: Sequence[Regressor], group: Column) -> Column:
    """Score each row with the model at index ``group``, returning null if that model is untrained.

    Expects rows with no missing inputs. All models must use the same input columns.
    """
    trained = [
        (i, model.scaler, model.network)
        for i, model in enumerate(models)
        if model.losses
    ]

    def predict_batch(groups: pa.Array, *batch: pa.Array) -> pa.Array:
        values = np.column_stack(
            [array.to_numpy(zero_copy_only=False) for array in batch]
        )
        outputs = np.full(len(values), np.nan)
        for group_index, scaler, network in trained:
            group_mask = groups.to_numpy() == group_index
            if group_mask.any():
                outputs[group_mask] = predict(scaler, network, values[group_mask])
        return pa.array(outputs, mask=np.isnan(outputs))

    input_cols = _as_doubles(models[0].scaler.inputs.columns)
    return apply_to_batches(predict_batch, DoubleType(), group, *input_cols)


def _as_doubles(names: Sequence[str]) -> list[Column]:
    return [column(name).cast("double") for name in names]
