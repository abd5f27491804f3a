"""Locality-sensitive hashing for edit distance using the CGK embedding.

A random walk (Chakraborty, Goldenberg and Koucky, 2016) emits the current symbol, and a random bit
determined by the step and the symbol decides whether it advances. Walks over two similar sequences
diverge at an edit and soon realign, so a small edit distance gives outputs that differ in few
coordinates. Sampling coordinates then gives a locality-sensitive hash for that Hamming distance.
"""

from dataclasses import dataclass

import numpy as np

from casecast.llm.kernels.arrays import GOLDEN_GAMMA

_TABLES_PER_WALK = 8
_MAX_WALKS = 48
_TRIALS = 1000


@dataclass(frozen=True)
class Sampler:
    """Random walks with odd multipliers ``coins[walk, step]``, sampled at ``steps[walk, table, :]``."""

    coins: np.ndarray
    steps: np.ndarray

    @classmethod
    def draw(
        cls, width: int, n_coordinates: int, rng: np.random.Generator
    ) -> "Sampler":
        """Draw one walk for windows of ``width`` symbols, with stratified step samples per table."""
        length = 2 * max(width, n_coordinates)
        samples = np.arange(n_coordinates) + rng.random(
            (1, _TABLES_PER_WALK, n_coordinates)
        )
        multipliers = rng.integers(2**32, size=(1, length), dtype=np.uint32) | 1
        return cls(multipliers, (samples * length / n_coordinates).astype(np.int64))

    @classmethod
    def for_recall(
        cls, width: int, n_edits: int, recall: float, n_coordinates: int, seed: int
    ) -> "Sampler":
        """Draw enough walks to reach ``recall`` on windows with ``n_edits`` random edits.

        Recall is estimated on random sequences. If too many walks are needed, retry with fewer
        sampled coordinates.
        """
        rng = np.random.default_rng([seed, width, n_edits])
        originals, edited = _simulate_edits(width, n_edits, rng)
        walks, missed = [], np.arange(_TRIALS)
        while not walks or len(missed) > (1 - recall) * _TRIALS:
            if len(walks) == _MAX_WALKS and n_coordinates > 1:
                return cls.for_recall(width, n_edits, recall, n_coordinates - 1, seed)
            walks.append(cls.draw(width, n_coordinates, rng))
            hashes = walks[-1].signatures(
                np.concatenate([originals[missed], edited[missed]])
            )
            missed = missed[np.not_equal(*np.split(hashes, 2, axis=1)).all(axis=0)]
        return cls(
            *(
                np.concatenate(part)
                for part in zip(*((w.coins, w.steps) for w in walks))
            )
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the symbol each walk emits at each step, indexed as ``[step, walk, window]``.

        A walk that finishes early wraps around, since padding would make all windows look similar.
        """
        n_walks, length = self.coins.shape
        symbols = windows[:, np.arange(length) % windows.shape[1]].ravel()
        positions = np.tile(np.arange(len(windows)) * length, (n_walks, 1))
        embedded = np.empty((length, n_walks, len(windows)), np.uint32)
        for step, output in enumerate(embedded):
            symbols.take(positions, out=output, mode="clip")
            positions += output * self.coins[:, step, None] >> 31
        return embedded

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Hash each window of 32-bit symbols for each table, indexed as ``[table, window]``."""
        embedded = self.embed(windows)
        n_walks, n_tables, n_coordinates = self.steps.shape
        hashes = (
            np.arange(1, n_walks * n_tables + 1, dtype=np.uint64).reshape(
                n_walks, n_tables, 1
            )
            << 32
        )
        for i in range(n_coordinates):
            hashes = (
                hashes + embedded[self.steps[..., i], np.arange(n_walks)[:, None]]
            ) * GOLDEN_GAMMA
        return hashes.reshape(n_walks * n_tables, len(windows))


def _simulate_edits(
    width: int, n_edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return random windows and copies with ``n_edits`` deletions, substitutions or insertions."""
    originals = rng.integers(2**32, size=(_TRIALS, width + n_edits), dtype=np.uint32)
    slots = np.stack(
        [rng.integers(2**32, size=originals.shape, dtype=np.uint32), originals], 2
    )
    masks = np.tile([False, True], (*originals.shape, 1))
    positions = rng.random((_TRIALS, width)).argsort(axis=1)[
        :, : min(n_edits, width // 2)
    ]
    edit_types = np.array([[False, False], [True, False], [True, True]])
    masks[np.arange(_TRIALS)[:, None], positions] = edit_types[
        rng.integers(3, size=positions.shape)
    ]
    edited = [row[mask][:width] for row, mask in zip(slots, masks)]
    return originals[:, :width], np.array(edited)
