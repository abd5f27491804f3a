"""Benchmark decontamination: find exact and approximate matches of test items in documents.

Items are bucketed by length. For each bucket, a sliding window of that length is taken at each
word of a document and embedded with CGK random walks, which map edit distance to Hamming distance.
Locality-sensitive hashing (LSH) samples coordinates of the embedding, with enough repetitions to
reach the target recall. An item that collides with a window is then aligned against the
surrounding text, so every reported distance is exact.

The benchmark is split into shards of bounded size and broadcast. The corpus is scanned once per
shard and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from casecast.llm.documents import filter_by_lookup, text_or_empty
from casecast.llm.kernels import arrays
from casecast.llm.kernels.alignment import find_best_alignments
from casecast.llm.kernels.cgk import Sampler
from casecast.llm.kernels.words import ALPHANUMERIC, Words
from casecast.llm.tasks import map_chunks, checkpoint_and_clean_shuffles

_LENGTH_BUCKET_GROWTH = 1.2
_VALUES_PER_BLOCK = 2**21
_PADDING_HASH = np.uint64(0x5555555555555555)


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and LSH parameters for the benchmark search.

    A document span matches an item if their word-level edit distance is at most ``edit_share``
    times the item's length. Exact matches are always found, and matches at the maximum distance
    are found with probability ``recall``. Items shorter than ``least_words`` words, such as "yes",
    are not evidence of contamination and are ignored. Each hash samples ``coordinates`` symbols
    of an embedding.
    """

    edit_share: float = 0.2
    recall: float = 0.98
    least_words: int = 4
    coordinates: int = 4
    part_bytes: int = 2**21
    seed: int = 0

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each item length."""
        return (lengths * self.edit_share + 1e-9).astype(np.int64)


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the best match, if any, of each benchmark item (``item_id``, ``text``) in each document.

    Words are runs of letters and digits, compared case-insensitively. Returns ``doc_id``,
    ``item_id``, ``edit_distance``, and the span as ``first_word`` (0-based) and ``n_words``. Null
    or empty text on either side never matches. Items are deduplicated; documents are not.
    """
    return _find_matches(documents, benchmark, config).drop("content")


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the closest item and its distance per document.

    Ties are broken by the smallest item id. An empty benchmark flags nothing.
    """
    matches = _find_matches(documents, benchmark, config)
    summary_df = matches.groupBy(struct("doc_id", "content").alias("row")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct("edit_distance", "item_id")).alias("closest"),
    )
    doc_keys = documents.select(
        struct("doc_id", xxhash64("text").alias("content")).alias("row")
    )
    return doc_keys.join(summary_df, "row", "left").selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.edit_distance",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all columns."""
    contaminated_df = (
        _find_matches(documents, benchmark, config)
        .select("doc_id", "content")
        .distinct()
    )
    join_keys = {"doc_id": col("doc_id"), "content": xxhash64("text")}
    return filter_by_lookup(
        documents, checkpoint_and_clean_shuffles(contaminated_df), join_keys, "anti"
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    if not (0 <= config.edit_share <= 0.4 and 0 < config.recall < 1):
        raise ValueError(
            "the share of edits lies between 0 and 0.4, the recall between 0 and 1"
        )
    valid_text = make_valid_utf8(text_or_empty()).alias("text")
    items = benchmark.select("item_id", valid_text).distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / config.part_bytes)
    corpus_df = documents.select(
        "doc_id", xxhash64("text").alias("content"), valid_text
    )
    schema = (
        f"doc_id {dict(corpus_df.dtypes)['doc_id']}, content long, item_id {items.dtypes[0][1]}, "
        "edit_distance long, first_word long, n_words long"
    )
    shard_matches = []
    for shard_id in range(n_shards):
        shard_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        shard_matches.append(
            map_chunks(
                corpus_df,
                partial(_scan_chunk, ItemIndex(shard_df.toArrow(), config)),
                schema,
            )
        )
    return reduce(DataFrame.union, shard_matches)


def _scan_chunk(index: "ItemIndex", piece: pa.RecordBatch) -> dict:
    doc_indices, item_indices, distances, starts, ends = index.occurrences(
        piece["text"]
    )
    return {
        "doc_id": piece["doc_id"].take(doc_indices),
        "content": piece["content"].take(doc_indices),
        "item_id": index.ids.take(item_indices),
        "edit_distance": distances,
        "first_word": starts,
        "n_words": ends - starts,
    }


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    lowercased = pc.utf8_lower(texts)
    return Words(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " "),
        ALPHANUMERIC,
    )


def _pairs(words: Words) -> np.ndarray:
    return words.hashes[:-1] * arrays.GOLDEN_GAMMA + words.hashes[1:]


def _extract_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(width)
    return np.where(
        positions < ends[:, None], hashes.take(positions, mode="clip"), _PADDING_HASH
    )


def _block_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    block_size = max(_VALUES_PER_BLOCK // values_per_row, 1)
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


class _LengthBucketIndex:
    """LSH tables for one length bucket: items of ``width`` words or slightly more."""

    def __init__(self, words: Words, item_indices: np.ndarray, config: SearchConfig):
        lengths = words.counts[item_indices]
        self.width = int(lengths.min())
        self.longest = int(lengths.max())
        self.edits = int(config.edits(lengths.max()))
        self._sampler = Sampler.for_recall(
            self.width, self.edits, config.recall, config.coordinates, config.seed
        )
        signature_blocks = [
            hashes for _, hashes in self._signatures(words, words.edges[item_indices])
        ]
        hashes = np.concatenate(signature_blocks, axis=1).ravel()
        order = np.argsort(hashes)
        self._tables = arrays.HashIndex(hashes[order])
        self._items = item_indices.astype(np.int32)[order % len(item_indices)]

    def candidates(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item indices and window starts of distinct LSH candidate pairs.

        Each start is rounded down to a multiple of ``width`` within its document.
        """
        packed_pairs = [np.zeros(0, np.int64)]
        for window_starts, hashes in self._signatures(words, starts):
            hits, table_offsets = self._tables.find(hashes.ravel())
            collision_counts = (
                np.searchsorted(self._tables.hashes, hashes.ravel()[hits], "right")
                - table_offsets
            )
            rounded_starts = (
                window_starts
                - (window_starts - words.edges[words.owners[window_starts]])
                % self.width
            )
            item_indices = self._items[
                arrays.concat_ranges(table_offsets, collision_counts)
            ]
            packed_pairs.append(
                np.unique(
                    np.repeat(
                        rounded_starts[hits % len(window_starts)], collision_counts
                    )
                    << 32
                    | item_indices
                )
            )
        rounded_starts, item_indices = np.divmod(
            np.unique(np.concatenate(packed_pairs)), 2**32
        )
        return item_indices, rounded_starts

    def _signatures(self, words: Words, starts: np.ndarray) -> Iterator[tuple]:
        for block in _block_slices(len(starts), self._sampler.coins.size):
            window_starts = starts[block]
            windows = _extract_windows(
                words.hashes,
                window_starts,
                words.edges[words.owners[window_starts] + 1],
                self.width,
            )
            yield window_starts, self._sampler.signatures(windows.astype(np.uint32))


class ItemIndex:
    """Search index over one benchmark shard, queried with chunks of the corpus."""

    def __init__(self, items: pa.Table, config: SearchConfig):
        words = _tokenize(items["text"])
        self.ids = arrays.to_contiguous_array(items["item_id"])
        self._search = config
        self._hashes = words.hashes
        self._edges = words.edges
        self._pairs = arrays.HashIndex(arrays.unique_counts(_pairs(words))[0])
        eligible_items = np.flatnonzero(words.counts >= max(config.least_words, 1))
        bucket_ids = (
            np.log(words.counts[eligible_items]) / math.log(_LENGTH_BUCKET_GROWTH)
        ).astype(int)
        self._classes = [
            _LengthBucketIndex(words, eligible_items[bucket_ids == bucket_id], config)
            for bucket_id in np.unique(bucket_ids)
        ]

    def occurrences(self, texts: pa.Array) -> np.ndarray:
        """Return the best match for each matching (text, item) pair, one per array column.

        The five rows are text index, item index, edit distance, span start and span end.
        """
        words = _tokenize(texts)
        bigram_hits, _ = self._pairs.find(_pairs(words))
        match_blocks = [np.zeros((5, 0), np.int64)]
        for bucket in self._classes:
            item_indices, starts = bucket.candidates(
                words, _candidate_starts(len(words), bigram_hits, bucket)
            )
            for block in _block_slices(len(item_indices), 16 * bucket.longest):
                match_blocks.append(
                    self._verified(
                        words, item_indices[block], starts[block], bucket.longest
                    )
                )
        matches = np.concatenate(match_blocks, axis=1)
        matches = matches[:, np.lexsort(matches[::-1])]
        return np.ascontiguousarray(matches[:, arrays.run_offsets(*matches[:2])[:-1]])

    def _verified(
        self,
        words: Words,
        item_indices: np.ndarray,
        starts: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        doc_indices = words.owners[starts]
        context_starts = np.maximum(starts - max_length, words.edges[doc_indices])
        contexts = _extract_windows(
            words.hashes, context_starts, words.edges[doc_indices + 1], 4 * max_length
        )
        patterns = _extract_windows(
            self._hashes,
            self._edges[item_indices],
            self._edges[item_indices + 1],
            max_length,
        )
        lengths = np.diff(self._edges)[item_indices]
        distances, *span_bounds = find_best_alignments(patterns, lengths, contexts)
        matches = np.stack(
            [
                doc_indices,
                item_indices,
                distances,
                *(span_bounds + context_starts - words.edges[doc_indices]),
            ]
        )
        return matches[:, distances <= self._search.edits(lengths)]


def _candidate_starts(
    n_words: int, bigram_hits: np.ndarray, bucket: _LengthBucketIndex
) -> np.ndarray:
    """Return the start positions of the windows that pass the bigram count filter.

    ``bigram_hits`` holds the corpus positions of bigrams that also occur in the benchmark. An edit
    changes at most two bigrams, so the filter never drops a window at which a match starts.
    """
    min_hits = bucket.width - 1 - 2 * bucket.edits
    if min_hits < 1:
        return np.arange(n_words)
    max_starts = bigram_hits[: max(len(bigram_hits) - min_hits + 1, 0)]
    min_starts = np.maximum(
        bigram_hits[min_hits - 1 :] - (bucket.width - 2),
        np.append(0, max_starts + 1)[:-1],
    )
    is_valid = min_starts <= max_starts
    return arrays.concat_ranges(
        min_starts[is_valid], (max_starts - min_starts + 1)[is_valid]
    )
