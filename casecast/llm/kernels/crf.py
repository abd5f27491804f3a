"""A linear-chain conditional random field with binary tags.

A tag sequence's score is the sum of ``scores`` over its 1s, plus ``coupling`` for each pair of
adjacent 1s. With two tags this is fully general, since the other transition weights can be absorbed
into the scores.
"""

from typing import NamedTuple

import numpy as np

_MAX_SCORE = 150
_CONVERGENCE_TOLERANCE = 1e-9


class Posterior(NamedTuple):
    """Per token: P(tag = 1), P(previous tag = 1 and tag = 1), and its log normaliser term."""

    marginals: np.ndarray
    pairs: np.ndarray
    log_terms: np.ndarray


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, coupling: float
) -> Posterior:
    """Compute the posterior of concatenated chains; ``has_previous`` is false at chain starts."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition = np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
    forward = odds * _forward_messages(odds, has_previous, transition)
    posterior_odds = (
        forward
        * _forward_messages(odds[::-1], np.roll(has_previous, -1)[::-1], transition)[
            ::-1
        ]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    previous_odds = transition * np.roll(forward, 1) * has_previous
    return Posterior(
        marginals, marginals * previous_odds / (1 + previous_odds), np.log1p(forward)
    )


def _forward_messages(
    odds: np.ndarray, has_previous: np.ndarray, transition: float
) -> np.ndarray:
    """Return the factor by which the preceding tokens in a chain scale each token's odds.

    The recursion is vectorised over tokens and propagates only while messages still change.
    Influence decays geometrically, so it converges in a few iterations regardless of chain length.
    """
    previous_odds = np.roll(odds, 1) * has_previous
    messages = (1 + transition * previous_odds) / (1 + previous_odds)
    has_next = np.append(has_previous[1:], False)
    active = np.flatnonzero(np.abs(messages - 1) > _CONVERGENCE_TOLERANCE)
    while len(active := active[has_next[active]]):
        previous_odds = odds[active] * messages[active]
        updated = (1 + transition * previous_odds) / (1 + previous_odds)
        active += 1
        has_changed = (
            np.abs(updated - messages[active]) > _CONVERGENCE_TOLERANCE * updated
        )
        messages[active] = updated
        active = active[has_changed]
    return messages
