"""Minimisation of smooth convex losses, and in-memory logistic regression."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative loss decrease is within ``tolerance``."""
    params = initial_params
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = loss_and_gradient(params + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        params = params + step
        decrease = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if decrease <= tolerance * abs(loss):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression; return coefficients then intercept, or zeros if no rows."""
    if not len(labels):
        return np.zeros(features.shape[1] + 1)
    means = features.mean(axis=0, dtype=np.float32)
    centred = features - means

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = log_odds(centred, params)
        errors = weights * (logistic(logits) - labels)
        loss = (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty / 2 * params @ params
        )
        return (
            loss,
            np.append(errors.astype(np.float32) @ centred, errors.sum())
            + penalty * params,
        )

    params = minimise(loss_and_gradient, np.zeros(features.shape[1] + 1), max_steps=100)
    return np.append(params[:-1], params[-1] - means @ params[:-1])


def log_odds(features: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Predict each row's log-odds from the fitted coefficients and intercept."""
    return features @ params[:-1].astype(np.float32) + params[-1]
