"""Reproducible fine-tuning using Adam with exact, full-batch gradients."""

import logging
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql.functions import lit

from casecast.ml.learner import Learner
from casecast.ml.network import Network, Scaler, adam_step, iter_blocks, predict
from casecast.ml.regressor import Regressor
from casecast.ml.scaling import DEFAULT_GROUP
from casecast.ml.shards import Shards, sharded
from casecast.ml.training import Examples

log = logging.getLogger(__name__)

_TRAIN, _TEST = 0, 1

# (number of completed updates, training loss, test loss)
StepLosses = tuple[int, float | None, float | None]


def fine_tune(
    model: Regressor,
    examples: Examples,
    n_steps: int = 10,
    learning_rate: float = 0.001,
) -> tuple[Regressor, list[StepLosses]]:
    """Fine-tune the network on examples where ``is_test`` is false, keeping the scaler fixed.

    Returns the tuned model and the loss history (half the mean squared error) from step 0. Each
    step is one pass, in which the executors sum the gradients of their shards in double precision.
    """
    df, inputs = examples.rows, model.scaler.inputs
    columns = (*inputs.columns, examples.target, "is_test")
    group = lit(DEFAULT_GROUP)
    group_sizes = {DEFAULT_GROUP: df.count()}
    state = Learner.start(model.scaler, model.network).state
    history = []
    with sharded(
        df, examples.keys, columns, group, group_sizes, 0, inputs.positions
    ) as shards:
        for step in range(n_steps + 1):
            network = Network(model.network.sizes, state[0].copy())
            means = _losses_and_gradient(shards, model.scaler, network)
            losses = [
                float(means[split][0]) if split in means else None
                for split in (_TRAIN, _TEST)
            ]
            log.info("step %d: training loss %s, test loss %s", step, *losses)
            history.append((step, *losses))
            if _TRAIN in means:
                adam_step(state, means[_TRAIN][1:], step + 1, learning_rate)
    return replace(model, network=network), history


def _losses_and_gradient(
    shards: Shards, scaler: Scaler, network: Network
) -> dict[int, np.ndarray]:
    """Return each non-empty split's mean loss, with the mean gradient appended for training."""

    def evaluate_shard(
        _group: int, _shard: int, matrix: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        is_test = matrix[:, -1] == 1
        for block in iter_blocks(matrix[~is_test, :-1]):
            inputs = scaler.standardise(block[:, :-1])
            indicators = scaler.indicators(block[:, :-1])
            loss, gradient = network.loss_and_gradient(inputs, block[:, -1], indicators)
            yield _TRAIN, np.hstack([len(block), loss, gradient])
        for block in iter_blocks(matrix[is_test, :-1]):
            errors = predict(scaler, network, block[:, :-1]) - block[:, -1]
            yield _TEST, np.array([len(block), errors @ errors / 2])

    sums = shards.sum(evaluate_shard, len(network.parameters))
    return {split: total[1:] / total[0] for split, total in sums.items()}
