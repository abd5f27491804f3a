"""Semi-supervised document quality classifier, co-trained from a small set of labels.

Two logistic regressions are trained on separate views of a document (Blum and Mitchell, 1998).
The content view uses word and character frequencies. The metadata view uses source, language,
declared length, compressed size and layout. In each round both models score the whole unlabelled
corpus, and each is retrained on the other's high-confidence pseudo-labels. Finally, both are
calibrated on a labelled holdout set and combined.

The texts are read once and reduced to compact feature vectors. Only bounded samples of these are
collected to the driver.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when, xxhash64

from casecast.functions.hashing import HASH_BITS, seeded_hash
from casecast.llm.documents import text_or_empty
from casecast.llm.kernels import arrays
from casecast.llm.kernels.fitting import fit_logistic, log_odds, logistic
from casecast.llm.kernels.words import LOWER_CASED, Words
from casecast.llm.tasks import (
    bounded_sample,
    map_chunks,
    checkpoint_and_clean_shuffles,
    tree_sum,
)
from casecast.operators.joins import materialise_lookup

log = logging.getLogger(__name__)

_WORD_BUCKETS = 128
_NAME_BUCKETS = 32
_VIEW_DIMENSIONS = {
    "content": _WORD_BUCKETS + 129 + 2,
    "metadata": 2 * _NAME_BUCKETS + 7,
}
_VIEWS = tuple(_VIEW_DIMENSIONS)
_CALIBRATION_INTERVAL = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Up to about ``max_labelled`` labelled documents are used, with a quarter held out for
    calibration. A prediction qualifies as a pseudo-label if its calibrated probability is at least
    ``confidence``. Each view samples about ``labels_per_round`` of these, matching the class
    distribution of the labelled data. Their total weight is at most ``pseudo_weight`` times that
    of the true labels.
    """

    rounds: int = 3
    confidence: float = 0.9
    max_labelled: int = 20_000
    labels_per_round: int = 4_000
    pseudo_weight: float = 0.5
    penalty: float = 0.1
    seed: int = 0


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score the quality of all documents, which must also have ``lang``, ``source`` and ``n_chars``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); null and conflicting labels are ignored.
    Returns ``doc_id``, ``score`` (the probability of good quality), ``kept`` (``score >= 0.5``),
    ``content_score`` and ``metadata_score``. A text that is null or has no words scores 0. Null
    metadata is treated as a regular value. If there are no labels, all other documents score 0.5.
    """
    features_df = checkpoint_and_clean_shuffles(
        _build_feature_vectors(documents, labels)
    )
    labelled = features_df.filter("has_words AND label IS NOT NULL")
    labelled = _LabelledSample(
        bounded_sample(labelled, config.max_labelled, ["key"], config.seed)
    )
    unlabelled = features_df.filter("has_words AND label IS NULL").select(
        "key", *_VIEWS
    )
    pseudo_batches = {view: [] for view in _VIEWS}
    models = {view: labelled.fit(view, [], config) for view in _VIEWS}
    for round_index in range(config.rounds):
        uniform_draw = seeded_hash(
            ["key"], config.seed, f"round {round_index}"
        ) / float(2**HASH_BITS)
        new_batches = _exchange_pseudo_labels(
            unlabelled.withColumn("draw", uniform_draw), models, labelled.shares, config
        )
        for view, pseudo_batch in new_batches.items():
            pseudo_batches[view].append(pseudo_batch)
            models[view] = labelled.fit(view, pseudo_batches[view], config)
            log.info(
                "the %s view learns from %d more pseudo-labels",
                view,
                len(pseudo_batch[1]),
            )
    score_fields = ", ".join(f"{view}_score double" for view in _VIEWS)
    schema = (
        f"doc_id {features_df.dtypes[0][1]}, score double, kept boolean, {score_fields}"
    )
    return map_chunks(
        features_df, partial(_score_batch, models, labelled.combine(models)), schema
    )


class _LabelledSample:
    """The labelled sample, split into a training set and a calibration holdout set."""

    def __init__(self, df: DataFrame):
        table = df.select("key", "label", *_VIEWS).toArrow().sort_by("key")
        self._views = {view: _feature_matrix(table, view) for view in _VIEWS}
        self._labels = table["label"].to_numpy()
        class_counts = np.bincount(self._labels, minlength=2)
        self.shares = (class_counts + 1) / (class_counts.sum() + 2)
        self._aside = np.zeros(len(table), bool)
        self._aside[
            np.argsort(self._labels, kind="stable")[1::_CALIBRATION_INTERVAL]
        ] = True

    def fit(
        self, view: str, pseudo_batches: list[tuple], config: CoTrainingConfig
    ) -> np.ndarray:
        """The calibrated regression of a view on the true labels and these pseudo-labels."""
        train_set = (self._views[view][~self._aside], self._labels[~self._aside])
        features, labels = map(np.concatenate, zip(train_set, *pseudo_batches))
        weights = np.ones(len(labels))
        pseudo_weights = weights[len(train_set[1]) :]
        pseudo_weights[:] = min(
            config.pseudo_weight * len(train_set[1]) / max(len(pseudo_weights), 1), 1
        )
        coefficients = fit_logistic(features, labels, weights, config.penalty)
        slope, intercept = self._calibration(
            [log_odds(self._views[view][self._aside], coefficients)]
        )
        return np.append(
            slope * coefficients[:-1], slope * coefficients[-1] + intercept
        )

    def combine(self, lines: dict[str, np.ndarray]) -> np.ndarray:
        """Fit a stacking model on both views' log-odds, given their coefficients in ``lines``."""
        return self._calibration(
            [log_odds(self._views[v][self._aside], lines[v]) for v in _VIEWS]
        )

    def _calibration(self, scores: list[np.ndarray]) -> np.ndarray:
        """Fit Platt scaling, whose smoothed targets prevent overconfidence on separable classes."""
        labels = self._labels[self._aside]
        n_negative, n_positive = np.bincount(labels, minlength=2)
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return fit_logistic(
            np.column_stack(scores), targets, np.ones(len(labels)), 0.01
        )


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    lines: dict[str, np.ndarray],
    class_priors: np.ndarray,
    config: CoTrainingConfig,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each view's features and labels for a sample pseudo-labelled by the other view."""
    logit_threshold = np.log(config.confidence / (1 - config.confidence))

    def confidence_mask(batch: pa.RecordBatch) -> np.ndarray:
        logits = np.stack(
            [log_odds(_feature_matrix(batch, view), lines[view]) for view in _VIEWS]
        )
        return np.stack([logits <= -logit_threshold, logits >= logit_threshold], axis=1)

    counts = tree_sum(
        unlabelled,
        lambda batches: (confidence_mask(b).sum(axis=2).ravel() for b in batches),
        4,
    )
    counts = np.maximum(counts.reshape(2, 2), 1)
    quotas = np.minimum(
        (counts / class_priors).min(axis=1, keepdims=True), config.labels_per_round
    )
    sampling_rates = quotas * class_priors / counts

    def sample_pseudo_labels(batch: pa.RecordBatch) -> dict:
        is_sampled = confidence_mask(batch) & (
            batch["draw"].to_numpy() < sampling_rates[..., None]
        )
        teachers, labels, row_indices = np.nonzero(is_sampled)
        return {
            "teacher": teachers,
            "label": labels,
            **{v: batch[v].take(row_indices) for v in _VIEWS},
        }

    schema = "teacher long, label long, content binary, metadata binary"
    table = map_chunks(unlabelled, sample_pseudo_labels, schema).toArrow()
    pseudo_batches = {}
    for view_index, view in enumerate(_VIEWS):
        examples = table.filter(table["teacher"].to_numpy() != view_index)
        pseudo_batches[view] = (
            _feature_matrix(examples, view),
            examples["label"].to_numpy(),
        )
    return pseudo_batches


def _score_batch(
    lines: dict[str, np.ndarray], combination: np.ndarray, batch: pa.RecordBatch
) -> dict:
    logits = {
        f"{view}_score": log_odds(_feature_matrix(batch, view), lines[view])
        for view in _VIEWS
    }
    logits["score"] = log_odds(np.column_stack(list(logits.values())), combination)
    has_words = batch["has_words"].to_numpy(zero_copy_only=False)
    scores = {name: logistic(values) * has_words for name, values in logits.items()}
    return {"doc_id": batch["doc_id"], "kept": scores["score"] >= 0.5, **scores}


def _feature_matrix(table: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    values, _ = arrays.unpack_binary(table[view], np.float16)
    return values.reshape(-1, _VIEW_DIMENSIONS[view]).astype(np.float32)


def _build_feature_vectors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    category_buckets = (
        pmod(xxhash64(name), lit(_NAME_BUCKETS)).alias(name)
        for name in ("lang", "source")
    )
    declared_length = greatest(col("n_chars").cast("long"), lit(0)).alias("n_chars")
    key = xxhash64("doc_id", "text").alias("key")
    input_df = documents.select(
        "doc_id", key, text_or_empty(), declared_length, *category_buckets
    )
    vector_fields = ", ".join(f"{view} binary" for view in _VIEWS)
    schema = (
        f"doc_id {input_df.dtypes[0][1]}, key long, has_words boolean, {vector_fields}"
    )
    unanimous_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    labels_df = labels.select("doc_id", col("quality").cast("int").alias("label"))
    labels_df = (
        labels_df.filter("label IN (0, 1)").groupBy("doc_id").agg(unanimous_label)
    )
    return map_chunks(input_df, _views, schema).join(
        materialise_lookup(labels_df), "doc_id", "left"
    )


def _views(piece: pa.RecordBatch) -> dict:
    words = Words(piece["text"], LOWER_CASED)
    texts = np.split(words.raw, words.text_edges[1:-1])
    # All non-ASCII bytes share one bin, so that rare scripts are not scored as low quality.
    char_counts = np.array(
        [np.bincount(np.minimum(text, 128), minlength=129) for text in texts]
    )
    views = {
        "content": _content_features(words, char_counts),
        "metadata": _metadata_features(piece, words, texts),
    }
    offsets = np.arange(len(piece) + 1)
    packed = {
        view: arrays.pack_binary(features.astype(np.float16), offsets)
        for view, features in views.items()
    }
    return {
        "doc_id": piece["doc_id"],
        "key": piece["key"],
        "has_words": words.counts > 0,
        **packed,
    }


def _content_features(words: Words, char_counts: np.ndarray) -> np.ndarray:
    """Compute square-root word and character frequencies, and distinct word and trigram ratios."""
    n_docs = len(words.counts)
    n_words = np.maximum(words.counts, 1)[:, None]
    buckets = words.owners * _WORD_BUCKETS + (
        words.hashes % np.uint64(_WORD_BUCKETS)
    ).view("i8")
    word_freqs = (
        np.bincount(buckets, minlength=n_docs * _WORD_BUCKETS).reshape(n_docs, -1)
        / n_words
    )
    distinct_ratios = []
    for hashes in (words.hashes, words.grams(3)):
        distinct, _ = arrays.unique_counts(
            words.owners << 40 | (hashes >> 24).view(np.int64)
        )
        distinct_ratios.append(
            np.bincount(distinct >> 40, minlength=n_docs)[:, None] / n_words
        )
    char_freqs = char_counts / char_counts.sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(word_freqs), np.sqrt(char_freqs), *distinct_ratios])


def _metadata_features(
    piece: pa.RecordBatch, words: Words, texts: list[np.ndarray]
) -> np.ndarray:
    """Compute language, source, size and layout features, leaving out the page's content."""
    sizes = np.diff(words.text_edges)
    n_words = words.counts + 1
    compression_ratio = (
        np.array([pa.compress(text, "lz4").size for text in texts]) / sizes
    )
    n_lines = (
        np.diff(np.flatnonzero(words.raw == ord("\n")).searchsorted(words.text_edges))
        + 1
    )
    log_length = np.log1p(piece["n_chars"].to_numpy()) / 4
    spacing = 2 * np.log(sizes / n_words / 6)
    layout = [
        log_length,
        log_length**2 / 2,
        compression_ratio,
        spacing,
        np.abs(spacing),
        np.log(n_lines) / 4,
    ]
    one_hot = [
        np.eye(_NAME_BUCKETS)[piece[name].to_numpy()] / 4 for name in ("lang", "source")
    ]
    return np.column_stack([*one_hot, *layout, np.log(sizes / n_lines) / 4])
