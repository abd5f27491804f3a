"""Toxic span tagging with a linear-chain conditional random field (CRF).

``fit_tagger`` trains on texts with word-level toxicity labels. If only document-level labels are
available, ``label_toxic_words`` derives word-level labels first. ``tag_toxicity`` then runs the
forward-backward algorithm over each full text, without a shuffle. Words are runs of letters and
digits, with A-Z lower-cased. There is no built-in word list.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from casecast.functions.hashing import seeded_hash
from casecast.llm.documents import text_or_empty
from casecast.llm.kernels import arrays
from casecast.llm.kernels.crf import forward_backward
from casecast.llm.kernels.fitting import minimise
from casecast.llm.kernels.words import ALPHANUMERIC, Words
from casecast.llm.tasks import (
    bounded_sample,
    apply_to_texts,
    map_chunks,
    checkpoint_and_clean_shuffles,
)
from casecast.storage.workspace import checkpoint

_STEM_BYTES = (5, 6, 7)
# Features per word: the word itself and its stems, then the previous and next words.
_N_WORD_FEATURES = 1 + len(_STEM_BYTES)
_N_FEATURES = _N_WORD_FEATURES + 2
_MIN_ODDS_RATIO = 25
_MIN_RELATIVE_EVIDENCE = 1 / 8
_BASE_IMPORTANCE = 0.02
_MARGINAL_THRESHOLD = 0.1
_TAGS_SCHEMA = "score double, spans array<struct<start long, end long, score double>>"


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF: a weight for each known feature, the bias, and the transition weight."""

    features: arrays.HashIndex
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its full text."""
        scores = np.full(len(words), self.bias)
        for hashes in _extract_features(words):
            matched, feature_indices = self.features.find(hashes)
            scores[matched] += self.weights[feature_indices]
        return forward_backward(
            scores, _continuation_mask(words), self.coupling
        ).marginals


def tag_toxicity(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` for each document.

    The score is the probability that any word reaching the marginal threshold is toxic, so length
    alone does not inflate it. It is never below the highest marginal. A span is a run of words
    with marginals of at least 0.5, from ``start`` to ``end`` (exclusive) in code points. Null
    texts and texts without words score 0.
    """
    tags = apply_to_texts(partial(_tag_texts, tagger), _TAGS_SCHEMA, col("text"))
    return documents.select("doc_id", tags.alias("tags")).select("doc_id", "tags.*")


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 12_000, seed: int = 0
) -> DataFrame:
    """Sample up to about ``max_per_class`` documents per class, returning ``text`` and ``toxic``.

    Null labels and ids are ignored. A document with several labels is toxic if any label is toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    doc_labels = checkpoint(doc_labels)
    clean, toxic = (
        bounded_sample(
            doc_labels.filter(col("toxic") == label), max_per_class, ["doc_id"], seed
        )
        for label in (0, 1)
    )
    sampled = documents.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    return sampled.drop("doc_id")


def label_toxic_words(labelled_df: DataFrame, max_cues: int = 100_000) -> DataFrame:
    """Derive ``text`` and ``toxic_words`` (word indices) from ``text`` and ``toxic`` (0 or 1).

    A cue is a word or stem that is far more frequent in toxic texts than in clean ones, and is
    significant after correcting for multiple testing. Words in a toxic text that match a cue are
    labelled toxic, unless the text contains a much stronger cue. Toxic texts with no cue provide
    no training signal and are dropped, as are unlabelled rows. Only the ``max_cues`` strongest
    cues are used.
    """
    df = labelled_df.select(
        text_or_empty(), (col("toxic").cast("int") == 1).alias("toxic")
    )
    df = checkpoint(df.filter("toxic IS NOT NULL"))
    counts = map_chunks(df, _count_cues, "cue long, toxic long, clean long").groupBy(
        "cue"
    )
    counts = checkpoint_and_clean_shuffles(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic_total, clean_total, n_tests = counts.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 2)"
    ).first()
    prior_odds = ((toxic_total or 0) + 1) / ((clean_total or 0) + 1)
    log_ratio = " + ".join(
        f"{label} * ln(greatest({label}, 1) / (toxic + clean) / {weight / (1 + prior_odds)}D)"
        for label, weight in (("toxic", prior_odds), ("clean", 1))
    )
    candidates = counts.filter(
        col("toxic") > _MIN_ODDS_RATIO * prior_odds * col("clean")
    )
    cues = candidates.selectExpr("cue", f"{log_ratio} AS evidence")
    cues = cues.filter(col("evidence") > math.log(n_tests + 2))
    cues = cues.orderBy(desc("evidence"), "cue").limit(max_cues).toArrow()
    hashes = cues["cue"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    label_fn = partial(
        _label_chunk,
        arrays.HashIndex(hashes[order]),
        cues["evidence"].to_numpy()[order],
    )
    word_labels_df = map_chunks(
        df, label_fn, "text string, toxic boolean, toxic_words array<long>"
    )
    return word_labels_df.filter("NOT toxic OR size(toxic_words) > 0").drop("toxic")


def fit_tagger(
    word_labels_df: DataFrame,
    max_snippets: int = 30_000,
    snippet_words: int = 10,
    rounds: int = 2,
    penalty: float = 0.3,
    seed: int = 0,
) -> Tagger:
    """Fit a CRF by maximising the likelihood of ``toxic_words`` (0-based indices) given ``text``.

    Texts are split into snippets, of which about ``max_snippets`` are sampled with inverse
    probability weighting. Toxic snippets are oversampled, as are hard negatives (clean snippets
    that the previous tagger scores highly) from the second round on. If there are no toxic words,
    the tagger flags nothing.
    """
    sample_hash = seeded_hash(["text"], seed, "snippets").alias("draw")
    df = word_labels_df.select(
        text_or_empty(), col("toxic_words").cast("array<long>"), sample_hash
    )
    schema = "importance double, features binary, tags binary"
    tagger = None
    for _ in range(rounds):
        importance_fn = partial(_total_importance, tagger, snippet_words)
        total = (
            map_chunks(df, importance_fn, "total double").agg(F.sum("total")).first()[0]
        )
        scale = max_snippets / (total or 1)
        sampled = map_chunks(
            df, partial(_sample_snippets, tagger, snippet_words, scale), schema
        ).toArrow()
        tagger = _fit_crf(
            sampled,
            1 / np.minimum(scale * sampled["importance"].to_numpy(), 1),
            penalty,
        )
    return tagger


def _continuation_mask(words: Words) -> np.ndarray:
    is_continuation = np.ones(len(words) + 1, bool)
    is_continuation[words.edges] = False
    return is_continuation[:-1]


def _word_features(words: Words) -> list[np.ndarray]:
    return [words.hashes, *map(words.prefixes, _STEM_BYTES)]


def _extract_features(words: Words) -> list[np.ndarray]:
    is_continuation = _continuation_mask(words)
    prev_hashes = np.roll(words.hashes, 1) * is_continuation
    next_hashes = np.roll(words.hashes * is_continuation, -1)
    return [*_word_features(words), prev_hashes ^ arrays.GOLDEN_GAMMA, ~next_hashes]


def _tag_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    marginals = tagger.marginals(words)
    candidates = np.flatnonzero(marginals >= _MARGINAL_THRESHOLD)
    clean_probs = np.ones(len(texts))
    np.multiply.at(clean_probs, words.owners[candidates], 1 - marginals[candidates])
    scores = np.maximum(
        1 - clean_probs, arrays.reduce_rows(np.maximum, marginals, words.edges)
    )

    is_toxic = marginals >= 0.5
    run_starts, run_ends = arrays.find_true_runs(is_toxic, words.owners)
    starts, ends = words.characters(np.concatenate([run_starts, run_ends - 1]))
    span_scores = arrays.reduce_rows(
        np.maximum,
        marginals[is_toxic],
        arrays.lengths_to_offsets(run_ends - run_starts),
    )
    spans = arrays.to_struct_array(
        start=starts[: len(run_starts)], end=ends[len(run_starts) :], score=span_scores
    )
    return arrays.to_struct_array(
        score=scores,
        spans=arrays.to_list_array(spans, run_starts.searchsorted(words.edges)),
    )


def _count_cues(piece: pa.RecordBatch) -> dict:
    """Compute the per-class document frequency of each word and stem in the batch."""
    words = Words(piece["text"], ALPHANUMERIC)
    cues, cue_indices = np.unique(
        np.concatenate(_word_features(words)), return_inverse=True
    )
    doc_cue_keys, _ = arrays.unique_counts(
        np.tile(words.owners, _N_WORD_FEATURES) << 32 | cue_indices
    )
    is_toxic = piece["toxic"].to_numpy(zero_copy_only=False)[doc_cue_keys >> 32]
    counts = np.bincount(
        2 * (doc_cue_keys & 0xFFFFFFFF) + is_toxic, minlength=2 * len(cues)
    )
    return {"cue": cues.view(np.int64), "toxic": counts[1::2], "clean": counts[0::2]}


def _label_chunk(
    cues: arrays.HashIndex, strengths: np.ndarray, piece: pa.RecordBatch
) -> dict:
    words = Words(pc.if_else(piece["toxic"], piece["text"], ""), ALPHANUMERIC)
    evidence = np.zeros(len(words))
    for hashes in _word_features(words):
        matched, cue_indices = cues.find(hashes)
        evidence[matched] = np.maximum(evidence[matched], strengths[cue_indices])
    max_evidence = arrays.reduce_rows(np.maximum, evidence, words.edges)
    toxic_indices = np.flatnonzero(
        evidence > _MIN_RELATIVE_EVIDENCE * max_evidence[words.owners]
    )
    positions = toxic_indices - words.edges[words.owners[toxic_indices]]
    toxic_words = arrays.to_list_array(
        positions, toxic_indices.searchsorted(words.edges)
    )
    return {"text": piece["text"], "toxic": piece["toxic"], "toxic_words": toxic_words}


def _split_snippets(tagger: Tagger | None, length: int, piece: pa.RecordBatch) -> tuple:
    """Return a batch's words, their tags, the snippet offsets and each snippet's importance."""
    words = Words(piece["text"], ALPHANUMERIC)
    rows = piece["toxic_words"].value_parent_indices().to_numpy()
    positions = piece["toxic_words"].flatten().fill_null(-1).to_numpy()
    tags = np.zeros(len(words), bool)
    tags[
        (words.edges[rows] + positions)[
            (positions >= 0) & (positions < words.counts[rows])
        ]
    ] = True
    offsets = np.append(
        np.flatnonzero(arrays.concat_ranges(0, words.counts) % length == 0), len(words)
    )
    word_scores = np.maximum(tags, tagger.marginals(words) if tagger else 0.0)
    importance = np.maximum(
        np.sqrt(arrays.reduce_rows(np.maximum, word_scores, offsets)), _BASE_IMPORTANCE
    )
    return words, tags, offsets, importance


def _total_importance(
    tagger: Tagger | None, length: int, piece: pa.RecordBatch
) -> dict:
    return {"total": [_split_snippets(tagger, length, piece)[-1].sum()]}


def _sample_snippets(
    tagger: Tagger | None, length: int, scale: float, piece: pa.RecordBatch
) -> dict:
    words, tags, offsets, importance = _split_snippets(tagger, length, piece)
    seeds = (
        piece["draw"].to_numpy()[words.owners[offsets[:-1]]] - words.room[offsets[:-1]]
    )
    is_sampled = arrays.mix64(seeds.view(np.uint64)) / 2.0**64 < scale * importance
    lengths = np.diff(offsets)[is_sampled]
    word_indices = arrays.concat_ranges(offsets[:-1][is_sampled], lengths)
    offsets = arrays.lengths_to_offsets(lengths)
    features = np.column_stack(
        [hashes[word_indices] for hashes in _extract_features(words)]
    )
    return {
        "importance": importance[is_sampled],
        "features": arrays.pack_binary(features, offsets),
        "tags": arrays.pack_binary(tags[word_indices], offsets),
    }


def _fit_crf(snippets: pa.Table, snippet_weights: np.ndarray, penalty: float) -> Tagger:
    tags, offsets = arrays.unpack_binary(snippets["tags"], bool)
    hashes = arrays.unpack_binary(snippets["features"], np.uint64)[0].reshape(
        -1, _N_FEATURES
    )
    # Only features seen on a toxic word get a weight; the bias accounts for all others.
    features = arrays.HashIndex(arrays.unique_counts(hashes[tags].ravel())[0])
    if not tags.any():
        return Tagger(features, np.zeros(0), -math.inf, 0.0)
    matched, feature_indices = features.find(hashes.ravel())
    word_indices = matched // _N_FEATURES
    weights = np.repeat(snippet_weights, np.diff(offsets))
    is_continuation = arrays.concat_ranges(0, np.diff(offsets)) > 0
    tag_pairs = tags & np.roll(tags, 1) & is_continuation
    # Diagonal preconditioning: scale down frequent features to even out the loss's curvature.
    scales = (
        np.append(np.bincount(feature_indices, tags[word_indices]), [tags.sum()] * 2)
        ** -0.25
    )

    def loss_and_gradient(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scales
        scores = (
            np.bincount(word_indices, params[feature_indices], len(tags)) + params[-2]
        )
        posterior = forward_backward(scores, is_continuation, params[-1])
        losses = posterior.log_terms - scores * tags - params[-1] * tag_pairs
        errors = weights * (posterior.marginals - tags)
        bias_coupling_grad = [errors.sum(), weights @ (posterior.pairs - tag_pairs)]
        gradient = (
            np.append(
                np.bincount(feature_indices, errors[word_indices]), bias_coupling_grad
            )
            + penalty * params
        )
        return weights @ losses + penalty / 2 * params @ params, gradient * scales

    initial_params = np.zeros(len(scales))
    initial_params[-2] = math.log(weights @ tags / weights.sum())
    *feature_weights, bias, coupling = (
        minimise(loss_and_gradient, initial_params / scales, 60, 1e-4) * scales
    )
    return Tagger(features, np.array(feature_weights), bias, coupling)
