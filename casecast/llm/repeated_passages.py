"""Substring deduplication: remove every passage that occurs more than once in a corpus.

The corpus is shuffled once into shards, and each shard is processed in three passes:

1. *Find candidates.* A window's anchor (minimizer) is the smallest hash among its shorter
   n-grams. Equal windows have equal anchors and adjacent windows tend to share one, so few anchors
   need counting.
2. *Verify.* Windows with a repeated anchor are counted by their own fingerprint of over 96 bits.
   A shard records only one position for each, and which windows always occur consecutively.
3. *Match.* Verified windows are merged into passages and compiled into Aho-Corasick automata,
   which scan all documents. A shard compiles only the passages it contains, so neither automaton
   size nor the work per document grows with the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from casecast.functions.columns import column, columns_except
from casecast.llm.documents import text_or_empty
from casecast.llm.kernels import arrays
from casecast.llm.kernels.words import CASE_SENSITIVE, Words
from casecast.llm.shards import SHARD_BYTES, ShardKeys, Shards, GlobalCounts

WINDOW_WORDS = 35
_GRAMS_PER_WINDOW = 16
_WORDS_PER_AUTOMATON = 400_000
_LEADING_ALPHABET_SIZE = 64
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<first_word long, n_words long>>"


def find_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Strip repeated sequences of ``window`` words from each document and report their spans.

    Words are split on ASCII whitespace and compared exactly. Every occurrence is removed, including
    the first, whether its duplicate is in the same document, another one or a duplicate row.
    Returns ``doc_id``, the remaining ``text`` with its formatting preserved, ``n_words``,
    ``n_removed`` and the removed ``spans``. Texts shorter than a window are unchanged; null becomes
    an empty string.
    """
    return _deduplicate_passages(
        documents.select("doc_id", text_or_empty()), window, shard_bytes
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_passages``, preserving all other columns.

    Documents that lose all their words are dropped. Those that lose none, including null texts,
    are unchanged.
    """
    passthrough_columns = columns_except(documents, "doc_id", "text")
    aliases = {name: f"carried_{i}" for i, name in enumerate(passthrough_columns)}
    input_df = documents.select(
        "doc_id",
        text_or_empty(),
        col("text").isNotNull().alias("has_text"),
        *(column(name).alias(alias) for name, alias in aliases.items()),
    )
    deduped_df = _deduplicate_passages(input_df, window, shard_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    deduped_df = deduped_df.withColumn("text", when(col("has_text"), col("text")))
    return deduped_df.select(
        *(col(aliases.get(name, name)).alias(name) for name in documents.columns)
    )


def _deduplicate_passages(df: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    shards = Shards(df, shard_bytes)
    anchor_totals = shards.totals(
        shards.send(partial(_count_anchors, window)), np.uint8
    )
    window_totals = shards.totals(
        shards.send(partial(_count_candidate_windows, window), anchor_totals), np.uint8
    )
    schema = f"{df.drop('text').schema.toNullable().toDDL()}, {_RESULT_SCHEMA}"
    return shards.apply(partial(_deduplicate_shard, window), schema, window_totals)


def _select_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each word (0 if none fits), and all anchor n-grams."""
    grams_per_window = min(_GRAMS_PER_WINDOW, (window + 1) // 2)
    grams = words.grams(window - grams_per_window + 1) | np.uint64(1)
    anchors = _sliding_extreme(np.minimum, grams, grams_per_window)
    anchors[words.room < window] = 0
    return (
        anchors,
        grams[
            grams == _sliding_extreme(np.maximum, anchors[::-1], grams_per_window)[::-1]
        ],
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = reducer(values[:-step], values[step:])
        covered += step
    return values


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 2).astype(np.uint8)


def _count_anchors(window: int, shard: pa.Table) -> ShardKeys:
    hashes, counts = arrays.unique_counts(
        _select_anchors(Words(shard["text"], CASE_SENSITIVE), window)[1]
    )
    return ShardKeys(hashes, hashes.astype(np.uint32), _clip_counts(counts))


def _count_candidate_windows(
    window: int, shard: pa.Table, anchor_totals: GlobalCounts
) -> ShardKeys:
    """Count the occurrences of each distinct window whose anchor is repeated in the corpus.

    A window's ``notes`` value is twice its first position, plus 1 if it and the window at the next
    position always occur together in this shard.
    """
    words = Words(shard["text"], CASE_SENSITIVE)
    anchors, anchor_grams = _select_anchors(words, window)
    repeated_anchors = arrays.unique_counts(anchor_grams)[0][anchor_totals.counts > 1]
    positions, _ = arrays.HashIndex(repeated_anchors).find(anchors)
    hash_high, hash_low = (words.grams(window, seed)[positions] for seed in (1, 2))
    order = np.lexsort((hash_low, hash_high))
    positions, hash_high, hash_low = positions[order], hash_high[order], hash_low[order]
    offsets = arrays.run_offsets(hash_high, hash_low)
    run_starts = offsets[:-1]
    counts = np.diff(offsets)

    window_ids = np.full(len(words) + 1, -1)
    window_ids[positions] = arrays.offsets_to_row_indices(offsets)
    next_ids = np.where(words.room[positions] > window, window_ids[positions + 1], -1)
    min_next, max_next = (
        arrays.reduce_rows(reducer, next_ids, offsets)
        for reducer in (np.minimum, np.maximum)
    )
    is_chained = (min_next == max_next) & (min_next >= 0) & (counts[min_next] == counts)
    fingerprints = np.column_stack(
        [hash_high[run_starts], hash_low[run_starts], hash_low[run_starts] >> 32]
    ).astype(np.uint32)
    return ShardKeys(
        hash_high[run_starts],
        fingerprints,
        _clip_counts(counts),
        2 * positions[run_starts] + is_chained,
    )


def _find_maximal_passages(
    window: int, windows: GlobalCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of one occurrence of each maximal passage that only occurs whole."""
    positions, is_chained = np.divmod(
        np.sort(windows.notes[windows.counts > 1]).astype(np.int64), 2
    )
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (is_chained[:-1] == 0) | (np.diff(positions) > 1)
    return positions[is_boundary[:-1]], positions[is_boundary[1:]] + window


def _encode_words(words: Words) -> str:
    """Encode each word as two characters from disjoint alphabets, so matches align with words.

    The automaton scans a state's transitions linearly, so one character per word would be too slow.
    """
    trailing, leading = np.divmod(words.numbers(), _LEADING_ALPHABET_SIZE)
    code_points = np.column_stack([leading, trailing + _LEADING_ALPHABET_SIZE]) + 1
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _build_automata(
    encoded_text: str, starts: np.ndarray, ends: np.ndarray
) -> Iterator[ahocorasick.Automaton]:
    for batch_start, batch_end in pairwise(
        arrays.run_offsets(np.cumsum(ends - starts) // _WORDS_PER_AUTOMATON)
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, end in zip(
            starts[batch_start:batch_end].tolist(), ends[batch_start:batch_end].tolist()
        ):
            automaton.add_word(encoded_text[2 * start : 2 * end])
        automaton.make_automaton()
        yield automaton


def _coverage_mask(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any occurrence of the given passages."""
    encoded_text = _encode_words(words)
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    for automaton in _build_automata(encoded_text, starts, ends):
        for doc_start, doc_end in pairwise(words.edges.tolist()):
            matches = automaton.iter(encoded_text[2 * doc_start : 2 * doc_end])
            flat_matches = np.fromiter(chain.from_iterable(matches), np.int64)
            if len(flat_matches):
                last_words, lengths = (flat_matches // 2).reshape(-1, 2).T
                np.add.at(coverage_deltas, doc_start + last_words + 1 - lengths, 1)
                np.add.at(coverage_deltas, doc_start + last_words + 1, -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _remove_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from the texts."""
    text_ends = words.text_edges[1:] - 1
    doc_indices = words.owners[starts]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.raw))[ends], text_ends[doc_indices]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel()]
    )
    keep_mask = np.repeat(
        np.arange(len(boundaries)) % 2 == 0, np.diff(boundaries, append=len(words.raw))
    )
    keep_mask[text_ends] = False
    sizes = np.diff(words.text_edges) - 1
    np.subtract.at(sizes, doc_indices, byte_ends - byte_starts)
    return arrays.pack_binary(
        words.raw[keep_mask], arrays.lengths_to_offsets(sizes)
    ).view(pa.string())


def _deduplicate_shard(window: int, shard: pa.Table, windows: GlobalCounts) -> dict:
    words = Words(shard["text"], CASE_SENSITIVE)
    starts, ends = arrays.find_true_runs(
        _coverage_mask(words, *_find_maximal_passages(window, windows)), words.owners
    )
    offsets = np.searchsorted(starts, words.edges)
    first_words = starts - words.edges[words.owners[starts]]
    return {
        **dict(zip(shard.column_names, shard.columns)),
        "text": _remove_spans(words, starts, ends),
        "n_words": words.counts,
        "n_removed": arrays.reduce_rows(np.add, ends - starts, offsets),
        "spans": arrays.to_list_array(
            arrays.to_struct_array(first_word=first_words, n_words=ends - starts),
            offsets,
        ),
    }
