"""Vectorized tokenization into words and word n-grams, as offsets and 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casecast.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    pack_binary,
    reduce_rows,
    concat_ranges,
    offsets_to_row_indices,
    unpack_binary,
)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def _make_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Each tokenization rule is a translation table over UTF-8 bytes that maps separators to spaces.
# Only A-Z are ever lowercased, and non-ASCII characters are always treated as word characters.
CASE_SENSITIVE = _make_translation_table(_WHITE_SPACE)
LOWER_CASED = CASE_SENSITIVE.lower()
ALPHANUMERIC = _make_translation_table(_NOT_ALPHANUMERIC).lower()


class Words:
    """A tokenized text column, with words indexed across all rows. Null texts have no words.

    ``raw`` holds the texts' bytes, each followed by a space, with row offsets in ``text_edges``.
    ``starts`` and ``lengths`` locate the words in ``raw``; ``edges`` holds per-row word offsets.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.raw, self.text_edges = unpack_binary(padded, np.uint8)
        self._bytes = np.frombuffer(
            self.raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._bytes != _SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.edges = np.searchsorted(self.starts, self.text_edges)
        self.counts = np.diff(self.edges)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each word."""
        return offsets_to_row_indices(self.edges)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.edges[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in 8-byte chunks."""
        hashes = mix64(
            self._read(self.starts, self.lengths)
            + self.lengths.view("u8") * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        offsets = 8 * concat_ranges(1, n_chunks)
        tails = self._read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        tails = reduce_rows(
            np.add,
            mix64(tails + offsets.view("u8") * GOLDEN_GAMMA),
            lengths_to_offsets(n_chunks),
        )
        hashes[long_words] = mix64(hashes[long_words] * GOLDEN_GAMMA + tails)
        return hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word. ``size`` must be at most 7."""
        return mix64(
            self._read(self.starts, np.minimum(self.lengths, size)) + np.uint64(size)
        )

    def grams(self, size: int, seed: int = 0) -> np.ndarray:
        """Return a rolling hash of the ``size``-gram at each word, truncated at the end of text."""
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 3
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(base), out=prefix_sums[1:])
        window_sums = (
            prefix_sums[np.arange(len(self)) + np.minimum(self.room, size)]
            - prefix_sums[:-1]
        )
        return mix64(window_sums * self._powers(pow(base, -1, 2**64)))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, so that IDs match exactly when the words' bytes do."""
        word_bytes = pack_binary(
            self._bytes[self._bytes != _SPACE], lengths_to_offsets(self.lengths)
        )
        return word_bytes.dictionary_encode().indices.to_numpy()

    def characters(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given words' zero-based start and end code point offsets in their texts."""
        continuations = np.flatnonzero(self.raw & 0xC0 == 0x80)
        byte_starts = self.starts[word_indices]
        offsets = np.stack(
            [
                self.text_edges[self.owners[word_indices]],
                byte_starts,
                byte_starts + self.lengths[word_indices],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(continuations, offsets)
        return start - text_start, end - text_start

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view("u8")

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self), base, np.uint64))
