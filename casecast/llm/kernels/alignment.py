"""Exact edit distance between a pattern and its best-matching substring of a text."""

import numpy as np


def find_best_alignments(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distance, start and end of each pattern's best match in its row of ``texts``.

    Only the first ``lengths[i]`` symbols of pattern ``i`` are used. Insertions, deletions and
    substitutions cost 1 each. Ties are broken by earliest end, then by shortest match.
    """
    width = texts.shape[1]
    # Each DP entry encodes distance * edit_cost + (width - start), so later starts win ties.
    edit_cost = width + 1
    insertion_costs = np.arange(width + 1) * edit_cost
    costs = np.tile(np.arange(width, -1, -1), (len(texts), 1))
    for position in range(patterns.shape[1]):
        next_costs = costs + edit_cost
        substitution_costs = (
            costs[:, :-1] + (texts != patterns[:, position, None]) * edit_cost
        )
        np.minimum(next_costs[:, 1:], substitution_costs, out=next_costs[:, 1:])
        next_costs = (
            np.minimum.accumulate(next_costs - insertion_costs, axis=1)
            + insertion_costs
        )
        costs = np.where((position < lengths)[:, None], next_costs, costs)
    ends = (costs // edit_cost).argmin(axis=1)
    distances, suffix_lengths = np.divmod(costs[np.arange(len(texts)), ends], edit_cost)
    return distances, width - suffix_lengths, ends
