"""A model bundled with its vocabularies for persistence and inference."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession

from casecast.functions.times import parse_date_key, key_of_day
from casecast.ml.network import InputSpec, Network, Scaler
from casecast.ml.regressor import Regressor
from casecast.operators.encoding import Vocabulary
from casecast.operators.features import POSITION_COLUMNS, Labels, has_labels
from casecast.schema import FEATURES, LABELS, MASK, MEASURES

STORED_MODEL_TYPE = """struct<
    inputs: array<struct<name: string, mean: double, scale: double>>,
    countries: array<string>,
    date_keys: array<string>,
    layers: array<struct<weights: array<array<double>>, bias: array<double>>>
>"""

LABEL_INPUTS = InputSpec(FEATURES)


def one_hot_inputs(labels: Labels) -> InputSpec:
    """Build the input spec for the measures, survey value and one-hot encoded country and day."""
    return InputSpec((*MEASURES, MASK), POSITION_COLUMNS, labels.indicator_names())


@dataclass(frozen=True, eq=False)
class StoredModel:
    """A regressor and the vocabularies needed to score reports exactly as at training time."""

    regressor: Regressor
    countries: tuple[str, ...]
    date_keys: tuple[str, ...]

    @classmethod
    def of(cls, regressor: Regressor, labels: Labels) -> "StoredModel":
        """Bundle a fitted model with the vocabularies used to encode its training data."""
        return cls(
            regressor,
            labels.countries.values,
            tuple(map(key_of_day, labels.days.values)),
        )

    @classmethod
    def from_struct(cls, row: Row) -> "StoredModel":
        """Deserialise a ``STORED_MODEL_TYPE`` struct. Inputs not in ``FEATURES`` are indicators."""
        names, means, scales = zip(
            *((entry.name, entry.mean, entry.scale) for entry in row.inputs)
        )
        numeric_cols = tuple(name for name in names if name in FEATURES)
        indicators = names[len(numeric_cols) :]
        inputs = InputSpec(
            numeric_cols, POSITION_COLUMNS if indicators else (), indicators
        )
        scaler = Scaler(inputs, np.array(means), np.array(scales))
        network = Network.from_layers(
            [(layer.weights, layer.bias) for layer in row.layers]
        )
        return cls(
            Regressor(scaler, network), tuple(row.countries), tuple(row.date_keys)
        )

    def to_struct(self) -> dict:
        """Serialise the model to a dict matching ``STORED_MODEL_TYPE``."""
        scaler = self.regressor.scaler
        if unknown := set(self.inputs.numeric) - set(FEATURES):
            raise ValueError(
                f"a stored model takes report features only, not {sorted(unknown)}"
            )
        return {
            "inputs": list(
                zip(self.inputs.names, scaler.means.tolist(), scaler.scales.tolist())
            ),
            "countries": self.countries,
            "date_keys": self.date_keys,
            "layers": [
                (w.tolist(), bias.tolist())
                for w, bias in self.regressor.network.layers()
            ],
        }

    @property
    def inputs(self) -> InputSpec:
        """The network's input spec."""
        return self.regressor.scaler.inputs

    def labels(self, spark: SparkSession) -> Labels:
        """Rebuild the model's country and day vocabularies."""
        countries = Vocabulary.of(spark, self.countries, "string")
        days = [parse_date_key(key) for key in self.date_keys]
        return Labels(countries, Vocabulary.of(spark, days, "date"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add labels and any indicator positions using the model's vocabularies."""
        labels = self.labels(df.sparkSession)
        encoded_df = labels.encode(df)
        return (
            labels.with_indicators(encoded_df) if self.inputs.positions else encoded_df
        )

    def can_score(self) -> Column:
        """Return a predicate for encoded rows that have every label the model requires."""
        return has_labels([label for label in LABELS if label in self.inputs.numeric])

    def knowing(self, labels: Labels) -> "StoredModel":
        """Return the model with unseen countries and days appended, preserving existing labels.

        The network treats day labels as ordinal, so unseen days before the last known day are
        skipped. A one-hot model has no weights for new values and is returned unchanged.
        """
        if self.inputs.positions:
            return self
        incoming = StoredModel.of(self.regressor, labels)
        last_day = max(self.date_keys, default="")
        return replace(
            self,
            countries=tuple(dict.fromkeys(self.countries + incoming.countries)),
            date_keys=(
                *self.date_keys,
                *(day for day in incoming.date_keys if day > last_day),
            ),
        )
