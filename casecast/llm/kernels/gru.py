"""A gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

Symbol ``s`` is member ``s % members`` of class ``s // members``, and its probability is
P(class) * P(member | class). Arrays are laid out as ``[step, unit, lane]``, where lanes are the
batch dimension: sequences processed in parallel.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from casecast.llm.kernels.arrays import run_offsets

_SYMBOLS_PER_WINDOW = 8192
_ADAM_BETAS = (0.9, 0.99)


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gates are stacked as update, reset and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward activations. ``before`` is each step's input state, not yet zeroed for a new text."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Gru:
    """Network dimensions. Input id ``symbols``, one past the last symbol, is the start token."""

    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def symbols(self) -> int:
        """The output vocabulary size."""
        return self.classes * self.members

    def unpack(self, vector: np.ndarray) -> Weights:
        """Split a flat weight or gradient vector into per-parameter views."""
        shapes = self._shapes()
        parts = np.split(vector, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that predict the unigram distribution of ``counts``."""
        rng = np.random.default_rng(seed)
        size = sum(np.prod(shape) for shape in self._shapes())
        vector = rng.normal(0, self.hidden**-0.5, size).astype(np.float32)
        weights = self.unpack(vector)
        smoothed = (counts + 1e-3).reshape(self.classes, self.members, 1)
        weights.class_bias[:] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        weights.member_bias[:] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        weights.to_class[:] = weights.to_member[:] = weights.gate_bias[:] = 0
        # Spread the update gate biases so memory timescales range from one step to a few dozen.
        weights.gate_bias[: self.hidden, 0] = np.linspace(0, -3, self.hidden)
        return vector

    def gradient(
        self,
        vector: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's mean loss, gradient (truncated at its start) and final state."""
        weights = self.unpack(vector)
        gradient = np.zeros_like(vector)
        cache = self._forward(weights, inputs, state)
        log_probs, d_states = self._output(
            weights, cache.states, targets, self.unpack(gradient)
        )
        self._backward(weights, inputs, cache, d_states, self.unpack(gradient))
        return -float(log_probs.mean()), gradient / targets.size, cache.states[-1]

    def log_likelihoods(
        self, vector: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each sequence in a ragged array.

        Sequences are batched one per lane, longest first, and state is carried across windows.
        """
        weights = self.unpack(vector)
        inputs = self.inputs(symbols, offsets)
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        totals = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), vector.dtype)
        position = 0
        while lanes := int(np.count_nonzero(lengths > position)):
            n_steps = min(
                max(_SYMBOLS_PER_WINDOW // lanes, 1), lengths[3 * lanes // 4] - position
            )
            steps = position + np.arange(n_steps)[:, None]
            indices = np.minimum(starts[:lanes] + steps, len(symbols) - 1)
            states = self._forward(weights, inputs[indices], state[:, :lanes]).states
            log_probs, _ = self._output(weights, states, symbols[indices])
            totals[order[:lanes]] += (log_probs * (steps < lengths[:lanes])).sum(
                axis=0, dtype=float
            )
            state, position = states[-1], position + n_steps
        return totals

    def inputs(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Shift each ragged row right and prepend the start token. Rows must be non-empty."""
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = self.symbols
        return inputs

    def _shapes(self) -> list[tuple[int, ...]]:
        units = self.hidden
        gates = 3 * self.hidden
        vocab_shape = (self.classes, self.members)
        recurrent = [
            (units, self.symbols + 1),
            (gates, units),
            (gates, units),
            (gates, 1),
        ]
        return [
            *recurrent,
            (self.classes, units),
            (self.classes, 1),
            (*vocab_shape, units),
            (*vocab_shape, 1),
        ]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        units = self.hidden
        half = np.array(0.5, state.dtype)
        # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2; the inner division is applied to the weights.
        scale = np.repeat(np.array([half, half, 1], state.dtype), units)[:, None]
        embedded = weights.embedding.T.copy().take(inputs, axis=0).transpose(0, 2, 1)
        gates = (scale * weights.from_input) @ embedded
        gates += scale * weights.gate_bias
        recurrent_weights = scale * weights.from_state
        state_projs = np.empty_like(gates)
        states = np.empty((len(inputs) + 1, *state.shape), state.dtype)
        states[0] = state
        carry_mask = inputs != self.symbols
        carry_all = carry_mask.all(axis=1).tolist()
        by_step = (
            gates[:, : 2 * units],
            *np.split(gates, 3, axis=1),
            state_projs,
            states[1:],
        )
        for step, (
            sigmoid_gates,
            update,
            reset,
            candidate,
            state_proj,
            next_state,
        ) in enumerate(zip(*by_step)):
            if not carry_all[step]:
                state = state * carry_mask[step].astype(state.dtype)
            np.dot(recurrent_weights, state, out=state_proj)
            sigmoid_gates += state_proj[: 2 * units]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= half
            sigmoid_gates += half
            candidate += reset * state_proj[2 * units :]
            np.subtract(np.tanh(candidate, out=candidate), state, out=next_state)
            next_state *= update
            next_state += state
            state = next_state
        return _ForwardCache(
            embedded, states[:-1], gates, state_projs[:, 2 * units :], states[1:]
        )

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the log probabilities of the targets.

        If ``grads`` is given, fill in its output layer gradients and return the state gradients too.
        """
        classes, members = np.divmod(targets.ravel(), self.members)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        classes, members = classes[order], members[order]
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        hidden = states.transpose(1, 0, 2).reshape(self.hidden, -1).take(order, axis=1)
        runs = [
            (classes[start], slice(start, end))
            for start, end in pairwise(run_offsets(classes))
        ]

        class_scores = weights.to_class @ hidden + weights.class_bias
        member_scores = np.empty((self.members, len(order)), hidden.dtype)
        for class_id, run in runs:
            member_scores[:, run] = (
                weights.to_member[class_id] @ hidden[:, run]
                + weights.member_bias[class_id]
            )
        training = grads is not None
        log_probs = _log_softmax(class_scores, classes, training)
        log_probs += _log_softmax(member_scores, members, training)
        if not training:
            return log_probs[inverse].reshape(targets.shape), None

        grads.to_class[:] = class_scores @ hidden.T
        grads.class_bias[:, 0] = class_scores.sum(axis=1)
        d_states = weights.to_class.T @ class_scores
        for class_id, run in runs:
            grads.to_member[class_id] = member_scores[:, run] @ hidden[:, run].T
            grads.member_bias[class_id, :, 0] = member_scores[:, run].sum(axis=1)
            d_states[:, run] += weights.to_member[class_id].T @ member_scores[:, run]
        d_states = (
            d_states.take(inverse, axis=1)
            .reshape(self.hidden, *targets.shape)
            .transpose(1, 0, 2)
        )
        return log_probs[inverse].reshape(targets.shape), d_states

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: Weights,
    ) -> None:
        units = self.hidden
        d_input_proj = np.empty_like(cache.gates)
        d_state_proj = np.empty_like(cache.gates)
        carry_mask = (inputs != self.symbols).astype(d_states.dtype)
        prev_states = cache.before * carry_mask[:, None]
        d_next = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, units, -1)
            d_update, d_reset, d_candidate = d_input_proj[step].reshape(3, units, -1)
            d_state = d_states[step] + d_next
            d_gated = d_state * update
            d_update[:] = d_gated * (1 - update) * (candidate - prev_states[step])
            d_candidate[:] = d_gated * (1 - candidate * candidate)
            d_state_proj[step, 2 * units :] = d_candidate_proj = d_candidate * reset
            d_reset[:] = d_candidate_proj * (1 - reset) * cache.recalled[step]
            d_state_proj[step, : 2 * units] = d_input_proj[step, : 2 * units]
            d_next = (
                d_state - d_gated + weights.from_state.T @ d_state_proj[step]
            ) * carry_mask[step]
        grads.from_input[:] = (d_input_proj @ cache.embedded.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.from_state[:] = (d_state_proj @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.gate_bias[:, 0] = d_input_proj.sum(axis=0).sum(axis=1)
        d_embedded = (weights.from_input.T @ d_input_proj).transpose(1, 0, 2)
        for unit, values in enumerate(d_embedded):
            grads.embedding[unit] = np.bincount(
                inputs.ravel(), values.ravel(), self.symbols + 1
            )


def _log_softmax(
    scores: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log probability of each column's target row.

    Overwrites ``scores``, leaving the loss gradient in it if ``compute_gradient`` is set.
    """
    flat_indices = targets * len(targets) + np.arange(len(targets))
    scores -= scores.max(axis=0)
    target_scores = scores.take(flat_indices)
    totals = np.exp(scores, out=scores).sum(axis=0)
    if compute_gradient:
        scores *= 1 / totals
        scores.reshape(-1)[flat_indices] -= 1
    return target_scores - np.log(totals)


class Trainer:
    """Adam with backpropagation truncated to ``window`` steps and a batch size up to ``lanes``."""

    def __init__(
        self, network: Gru, vector: np.ndarray, rate: float, window: int, lanes: int
    ):
        self.vector = vector.copy()
        self._network = network
        self._rate = rate
        self._window = window
        self._lanes = lanes
        self._moments = np.zeros((2, len(vector)), vector.dtype)
        self._steps = 0

    def learn(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the sequences, concatenated and split into equal-length lanes."""
        lanes = min(max(len(symbols) // (8 * self._window), 1), self._lanes)
        shape = (lanes, -(-len(symbols) // lanes))
        inputs = np.resize(self._network.inputs(symbols, offsets), shape).T.copy()
        targets = np.resize(symbols, shape).T.copy()
        state = np.zeros((self._network.hidden, lanes), self.vector.dtype)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            _, gradient, state = self._network.gradient(
                self.vector, inputs[window], targets[window], state
            )
            self._step(gradient)

    def _step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        bias_corrected = []
        for moment, decay, value in zip(
            self._moments, _ADAM_BETAS, (gradient, gradient**2)
        ):
            # The epsilon keeps moments with zero gradient from decaying into slow denormal numbers.
            moment += (1 - decay) * (value + 1e-20 - moment)
            bias_corrected.append(moment / (1 - decay**self._steps))
        self.vector -= (
            self._rate * bias_corrected[0] / (np.sqrt(bias_corrected[1]) + 1e-5)
        )
