"""Prefix-filter signatures for token sets, and exact overlaps between two small set collections."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from casecast.llm.kernels.arrays import (
    HashIndex,
    unique_counts,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

_MATRIX_CELLS = 2**22

Ragged = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter in which sets with Jaccard similarity >= ``threshold`` share a signature.

    Tokens are ordered by frequency. A rare token in a set's prefix is a signature by itself; each
    frequency cutoff in ``class_floors`` adds one token per signature (Wang et al., 2016). Tokens
    are combined only within their frequency class and hash group, which keeps the number of
    signatures close to the number of tokens.

    A set that shares no ``k``-combination of ``n`` tokens is missing at least ``n - k + 1`` of
    them. The prefix is extended until the total missing exceeds what the threshold allows.
    """

    threshold: Fraction
    class_floors: tuple[int, ...]

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return a set's signatures, given the tokens it shares with other sets, rarest first."""
        prefix_length = len(tokens) - self.least_overlap(size) + 1
        arities = 1 + np.searchsorted(self.class_floors, frequencies, "right")
        if arities[prefix_length - 1] == 1:
            return tokens[:prefix_length]
        # Both sets in a pair must group tokens identically, so use the smaller set's magnitude.
        magnitudes = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        group_counts = {self._groups(2**magnitude) for magnitude in magnitudes}
        signatures = [
            _combinations(tokens, arities, n_groups, prefix_length)
            for n_groups in group_counts
        ]
        return unique_counts(np.concatenate(signatures))[0]

    def _groups(self, size: int) -> int:
        """Choose a group count for 1-2 prefix tokens per group, capped so a valid prefix exists."""
        slack_per_group = sum(range(len(self.class_floors) + 1))
        target_groups = max(math.ceil((1 - self.threshold) * size * 2 / 3), 1)
        return min(target_groups, (self.least_overlap(size) - 1) // slack_per_group)


def _combinations(
    tokens: np.ndarray, arities: np.ndarray, n_groups: int, min_coverage: int
) -> np.ndarray:
    if not n_groups:
        return tokens[:min_coverage]
    buckets = arities * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    bucket_ranks = np.empty_like(order)
    bucket_ranks[order] = concat_ranges(0, np.diff(run_offsets(buckets[order])))
    prefix = order[
        order <= np.searchsorted(np.cumsum(bucket_ranks >= arities - 1), min_coverage)
    ]

    tokens = tokens[prefix]
    bucket_ranks = bucket_ranks[prefix]
    remaining = arities[prefix] - 1
    sums = tokens
    last_indices = np.arange(len(prefix))
    signatures = []
    while len(last_indices):
        signatures.append(sums[remaining == 0])
        n_choices = np.where(remaining > 0, bucket_ranks[last_indices], 0)
        last_indices = concat_ranges(last_indices - n_choices, n_choices)
        sums = np.repeat(sums, n_choices) + tokens[last_indices]
        remaining = np.repeat(remaining - 1, n_choices)
    return np.concatenate(signatures)


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right hash sets."""
    left_hashes = unique_counts(left[0])[0]
    common = HashIndex(left_hashes[HashIndex(np.sort(right[0])).find(left_hashes)[0]])
    sides = []
    for values, offsets in (left, right):
        found, columns = common.find(values)
        sides.append(
            (len(offsets) - 1, offsets_to_row_indices(offsets)[found], columns)
        )
    result = np.zeros([n_sets for n_sets, _, _ in sides], np.int64)
    block_width = max(min(_MATRIX_CELLS // max(result.shape), len(common.hashes)), 1)
    for start in range(0, len(common.hashes), block_width):
        matrices = [
            np.zeros((n_sets, block_width), np.float32) for n_sets, _, _ in sides
        ]
        for matrix, (_, rows, columns) in zip(matrices, sides):
            in_block = (columns >= start) & (columns < start + block_width)
            matrix[rows[in_block], columns[in_block] - start] = 1
        result += (matrices[0] @ matrices[1].T).astype(np.int64)
    return result


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
