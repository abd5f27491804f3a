"""NumPy kernels for blocks of rows: input standardisation, a ReLU network and Adam."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

# Rows are multiplied in fixed-shape blocks so that they fit in the CPU cache and a row's result
# does not depend on which other rows it is scored with.
_BLOCK_ROWS = 384

_LAST_HIDDEN_BIAS = 2.0
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class InputSpec:
    """Model inputs: the ``numeric`` columns, followed by the named 0/1 ``indicators``.

    Indicators are stored sparsely: each of the ``positions`` columns holds the index of one
    active indicator, or null.
    """

    numeric: tuple[str, ...]
    positions: tuple[str, ...] = ()
    indicators: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The required input columns."""
        return (*self.numeric, *self.positions)

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the network's inputs, in order."""
        return (*self.numeric, *self.indicators)


@dataclass(frozen=True, eq=False)
class Indicators:
    """Sparse representation of the standardised indicators for a block of rows.

    Each row equals the baseline ``at_zero`` plus the increments in ``lifts`` at the indices in
    ``places``. Both ``lifts`` and ``places`` have shape ``[position column, row]``.
    """

    at_zero: np.ndarray
    places: np.ndarray
    lifts: np.ndarray

    def of_rows(self, rows: slice) -> "Indicators":
        """Return the indicators for a slice of rows."""
        return Indicators(self.at_zero, self.places[:, rows], self.lifts[:, rows])

    def times(
        self, weights: np.ndarray, scratch: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply the indicators by a layer's weights, returning a ``[unit, row]`` matrix.

        ``scratch`` holds one ``[row, unit]`` matrix for the result and one per position column.
        """
        if scratch is None:
            n_positions, n_rows = self.places.shape
            scratch = np.empty(
                (n_positions + 1, n_rows, weights.shape[1]), weights.dtype
            )
        result, gathered_weights = scratch[0], scratch[1:]
        # The scaler has already validated the indices; a bounds check here would force a copy.
        weights.take(self.places, axis=0, out=gathered_weights, mode="wrap")
        np.einsum("pr,pru->ru", self.lifts, gathered_weights, out=result)
        result += self.at_zero @ weights
        return result.T

    def write_gradient(
        self,
        delta: np.ndarray,
        out: np.ndarray,
        flat_indices: np.ndarray,
        scratch: np.ndarray,
    ) -> None:
        """Write the weight gradient to ``out``, given the output gradient of :meth:`times`.

        ``flat_indices`` has the shape of ``_as_complex_view(out)`` and holds the flat index of
        each of its elements.
        """
        np.dot(self.at_zero[:, None], delta.sum(axis=1)[None], out=out)
        flat_out = _as_complex_view(out).reshape(-1)
        row_deltas = scratch[0]
        scaled_deltas = scratch[-1]
        row_deltas[:], updates = delta.T, scaled_deltas.reshape(-1).view(flat_out.dtype)
        for indices, increments in zip(self.places, self.lifts):
            np.einsum("r,ru->ru", increments, row_deltas, out=scaled_deltas)
            np.add.at(flat_out, flat_indices.take(indices, axis=0).ravel(), updates)


def aligned_copy(values: np.ndarray, dtype: type) -> np.ndarray:
    """Return a cache-line-aligned copy, which makes vectorised arithmetic up to twice as fast."""
    n_bytes = values.size * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    copy = (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(values.shape)
    )
    copy[:] = values
    return copy


def _as_complex_view(matrix: np.ndarray) -> np.ndarray:
    """View adjacent column pairs as complex numbers, so that one addition updates two values.

    A matrix with an odd number of columns is returned unchanged.
    """
    return (
        matrix
        if matrix.shape[1] % 2
        else matrix.view(np.result_type(matrix, np.complex64))
    )


@dataclass(frozen=True, eq=False)
class Scaler:
    """Per-input means and scales, used to standardise values as ``(value - mean) / scale``."""

    inputs: InputSpec
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def identity(cls, inputs: InputSpec) -> "Scaler":
        """Create a scaler that leaves every input unchanged."""
        return cls(inputs, np.zeros(len(inputs.names)), np.ones(len(inputs.names)))

    def standardise(self, values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Return the standardised numeric inputs for rows laid out as ``inputs.columns``."""
        n_numeric = len(self.inputs.numeric)
        scaled = values[:, :n_numeric].astype(np.float64, order="F")
        scaled -= self.means[:n_numeric]
        scaled /= self.scales[:n_numeric]
        return scaled.astype(dtype, copy=False)

    def indicators(
        self, values: np.ndarray, dtype: type = np.float64
    ) -> Indicators | None:
        """Return the standardised indicators, if any, for rows laid out as ``inputs.columns``."""
        if not self.inputs.indicators:
            return None
        n_numeric = len(self.inputs.numeric)
        means = self.means[n_numeric:]
        scales = self.scales[n_numeric:]
        positions = np.ascontiguousarray(values[:, n_numeric:].T)
        is_present = ~np.isnan(positions)
        indices = np.where(is_present, positions, 0).astype(int)
        increments = is_present / scales.take(indices)
        return Indicators(
            (-means / scales).astype(dtype), indices, increments.astype(dtype)
        )


@dataclass(frozen=True, eq=False)
class Network:
    """Feed-forward ReLU network with one linear output and a flat vector of weights and biases.

    ``sizes`` lists the number of inputs, followed by each layer's number of outputs.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[tuple[Sequence, Sequence]]) -> "Network":
        """Build a network from ``(weights, bias)`` pairs; ``weights[i][j]`` connects i to j."""
        sizes = (len(layers[0][0]), *(len(bias) for _, bias in layers))
        flat_params = [np.ravel(param) for layer in layers for param in layer]
        return cls(sizes, np.concatenate(flat_params, dtype=np.float64))

    @classmethod
    def initial(
        cls, inputs: InputSpec, hidden_layers: Sequence[int], seed: int
    ) -> "Network":
        """Initialise Glorot-uniform weights, with two exceptions to stabilise short training runs.

        Indicator weights start at zero, because a rare indicator is very large once standardised.
        The few units of the last hidden layer start well inside their active range, with positive
        output weights: random initialisation can lead to dead ReLUs, which bound the output from
        above or below.
        """
        rng = np.random.default_rng(seed)
        layers = []
        for shape in pairwise((len(inputs.numeric), *hidden_layers, 1)):
            limit = np.sqrt(6 / sum(shape))
            layers.append([rng.uniform(-limit, limit, shape), np.zeros(shape[1])])
        if hidden_layers:
            (_, hidden_bias), (output_weights, output_bias) = layers[-2:]
            hidden_bias[:], output_weights[:] = _LAST_HIDDEN_BIAS, limit / 2
            output_bias -= hidden_bias @ output_weights
        layers[0][0] = np.pad(layers[0][0], ((0, len(inputs.indicators)), (0, 0)))
        return cls.from_layers(layers)

    def __post_init__(self):
        if len(self.parameters) != sum((n + 1) * m for n, m in pairwise(self.sizes)):
            raise ValueError(
                f"{len(self.parameters)} parameters don't fit layers {self.sizes}"
            )

    def matrices(self) -> list[np.ndarray]:
        """Return each layer's weights with the bias as the last row, as views of ``parameters``."""
        matrices, start = [], 0
        for n_in, n_out in pairwise(self.sizes):
            end = start + (n_in + 1) * n_out
            matrices.append(self.parameters[start:end].reshape(n_in + 1, n_out))
            start = end
        return matrices

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights and bias, as views of ``parameters``."""
        return [(matrix[:-1], matrix[-1]) for matrix in self.matrices()]

    def rescaled(self, shift: float, factor: float) -> "Network":
        """Return a copy of the network that computes ``shift + factor * output``."""
        result = Network(self.sizes, self.parameters.astype(np.float64))
        weights, bias = result.layers()[-1]
        weights *= factor
        bias[:] = shift + factor * bias
        return result

    def outputs(
        self, inputs: np.ndarray, indicators: Indicators | None = None
    ) -> np.ndarray:
        """Run a forward pass and return the output for each row of standardised inputs."""
        return Propagation.fitting(self, inputs, indicators).outputs(inputs, indicators)

    def loss_and_gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        indicators: Indicators | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return half the sum of squared errors and its gradient with respect to the parameters."""
        propagation = Propagation.fitting(self, inputs, indicators)
        return propagation.loss_and_gradient(inputs, targets, indicators)


class Propagation:
    """Forward and backward passes over fixed-shape blocks, using preallocated buffers.

    In-place parameter updates are picked up, and each call overwrites the previous result.
    A layer's activations have one column per example and a final row of ones for the bias term.
    Between calls, ``scratch`` is available as a temporary buffer with the gradient's shape.
    """

    def __init__(
        self,
        network: Network,
        n_rows: int,
        n_numeric: int,
        n_positions: int,
        dtype: type,
    ):
        *starts, end = accumulate(size + 1 for size in (n_numeric, *network.sizes[1:]))
        self._matrices = network.matrices()
        self._all_values = aligned_copy(np.ones((end, n_rows), dtype), dtype)
        self._values = np.split(self._all_values, starts)
        self._units = [values[:-1] for values in self._values]
        zeros = aligned_copy(np.zeros((max(network.sizes[1:]), n_rows), dtype), dtype)
        self._zeros = [zeros[: len(units)] for units in self._units]
        self._gradient = aligned_copy(network.parameters, dtype)
        indicator_scratch_shape = (n_positions + 1, n_rows, network.sizes[1])
        shapes = (self._all_values.shape, indicator_scratch_shape, self._gradient.shape)
        # These three arrays are never needed at once, so they share a buffer to stay in CPU cache.
        buffer = aligned_copy(np.zeros(max(map(math.prod, shapes)), dtype), dtype)
        self._all_slopes, self._by_position, self.scratch = (
            buffer[: math.prod(shape)].reshape(shape) for shape in shapes
        )
        self._slopes = [slopes[:-1] for slopes in np.split(self._all_slopes, starts)]
        self._gradients = Network(network.sizes, self._gradient).matrices()
        indicator_grad = _as_complex_view(self._gradients[0][n_numeric:-1])
        self._entries = np.arange(indicator_grad.size).reshape(indicator_grad.shape)

    @classmethod
    def fitting(
        cls, network: Network, inputs: np.ndarray, indicators: Indicators | None
    ) -> "Propagation":
        """Create an instance with buffers sized for the given block."""
        n_positions = len(indicators.places) if indicators else 0
        return cls(network, *inputs.shape, n_positions, inputs.dtype)

    def outputs(self, inputs: np.ndarray, indicators: Indicators | None) -> np.ndarray:
        """Run a forward pass and return the output for each row of standardised inputs."""
        values = self._values
        units = self._units
        first_layer = self._matrices[0]
        n_numeric = inputs.shape[1]
        units[0][:] = inputs.T
        numeric_weights = (
            np.concatenate([first_layer[:n_numeric], first_layer[-1:]])
            if indicators
            else first_layer
        )
        np.matmul(numeric_weights.T, values[0], out=units[1])
        if indicators:
            units[1] += indicators.times(first_layer[n_numeric:-1], self._by_position)
        for layer in range(1, len(self._matrices)):
            np.maximum(units[layer], self._zeros[layer], out=units[layer])
            np.matmul(self._matrices[layer].T, values[layer], out=units[layer + 1])
        return units[-1][0]

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, indicators: Indicators | None
    ) -> tuple[float, np.ndarray]:
        """Return half the sum of squared errors and its gradient with respect to the parameters."""
        errors = self.outputs(inputs, indicators)
        errors -= targets
        loss = float(errors @ errors) / 2
        delta = self._units[-1]
        self._all_slopes[:] = self._all_values > 0
        for layer in range(len(self._matrices) - 1, 0, -1):
            np.matmul(self._values[layer], delta.T, out=self._gradients[layer])
            delta = np.dot(self._matrices[layer][:-1], delta, out=self._units[layer])
            delta *= self._slopes[layer]
        first_layer_grad = self._gradients[0]
        n_numeric = inputs.shape[1]
        np.matmul(self._values[0], delta.T, out=first_layer_grad[: n_numeric + 1])
        if indicators:
            first_layer_grad[-1] = first_layer_grad[n_numeric]
            indicators.write_gradient(
                delta, first_layer_grad[n_numeric:-1], self._entries, self._by_position
            )
        return loss, self._gradient


def iter_blocks(values: np.ndarray, size: int = _BLOCK_ROWS) -> Iterator[np.ndarray]:
    """Iterate over consecutive blocks of at most ``size`` rows."""
    return (values[start : start + size] for start in range(0, len(values), size))


def predict(scaler: Scaler, network: Network, values: np.ndarray) -> np.ndarray:
    """Return the network's predictions for unscaled rows."""
    padded = np.pad(values, ((0, -len(values) % _BLOCK_ROWS), (0, 0)), mode="edge")
    n_numeric = len(scaler.inputs.numeric)
    n_positions = len(scaler.inputs.positions)
    propagation = Propagation(network, _BLOCK_ROWS, n_numeric, n_positions, np.float64)
    outputs = [
        propagation.outputs(scaler.standardise(block), scaler.indicators(block)).copy()
        for block in iter_blocks(padded)
    ]
    return np.ravel(outputs)[: len(values)]


def adam_step(
    state: Sequence[np.ndarray],
    gradient: np.ndarray,
    step: float,
    rate: float,
    scratch: np.ndarray | None = None,
) -> None:
    """Apply one Adam update in place to ``state``: the parameters, first moment and second moment.

    The constants follow Kingma and Ba (2015); ``step`` is 1-based. If ``scratch`` is provided,
    both it and ``gradient`` are overwritten to avoid allocating temporary arrays.
    """
    beta1, beta2, epsilon = 0.9, 0.999, 1e-8
    parameters, first_moment, second_moment = state
    update = np.subtract(gradient, first_moment, out=scratch)
    update *= 1 - beta1
    first_moment += update
    squared_grad = np.square(gradient, out=None if scratch is None else gradient)
    squared_grad -= second_moment
    squared_grad *= 1 - beta2
    second_moment += squared_grad
    denominator = np.divide(second_moment, 1 - beta2**step, out=squared_grad)
    np.sqrt(denominator, out=denominator)
    denominator += epsilon
    np.multiply(first_moment, rate / (1 - beta1**step), out=update)
    update /= denominator
    parameters -= update
