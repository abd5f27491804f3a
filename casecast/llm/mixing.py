"""Resample a corpus to target domain weights when documents can belong to multiple domains.

A classifier trained on a labeled table gives each document a posterior over the domains. Sampled
at rate ``r``, a document of ``t`` tokens adds ``r * t * posterior`` to the expected token counts.
Projected gradient descent fits one nonnegative sampling rate per document, so that these totals
match the targets in the least-squares sense.

Each step needs only one corpus-wide sum per domain. The rates are never stored, shuffled or
collected: each task recomputes them from its posteriors and the short list of gradient steps.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    floor,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from casecast.functions.hashing import HASH_BITS, seeded_hash
from casecast.llm.documents import unique_column_name
from casecast.llm.kernels import arrays
from casecast.llm.kernels.words import LOWER_CASED, Words
from casecast.llm.tasks import bounded_sample, apply_to_texts, tree_sum
from casecast.storage.workspace import checkpoint

log = logging.getLogger(__name__)

_BUCKET_BITS = 16
_PRIOR_WORDS = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed words, tokenized on ASCII whitespace.

    Words aren't independent, so each text's effective length is capped at ``evidence_words``.
    This keeps posteriors soft for mixed-domain texts. A text with no words gets a uniform posterior.
    """

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray
    evidence_words: float = 8

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token counts and a posterior matrix indexed by ``[text, domain]``."""
        words = Words(texts, LOWER_CASED)
        buckets = _buckets(words)
        scores = np.zeros((len(texts), len(self.domains)))
        for domain_id, log_probs in enumerate(self.log_likelihoods):
            scores[:, domain_id] = arrays.reduce_rows(
                np.add, log_probs.take(buckets), words.edges
            )
        scores *= (self.evidence_words / np.maximum(words.counts, self.evidence_words))[
            :, None
        ]
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return words.counts, exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    labeled_df: DataFrame,
    domains: Sequence[str],
    max_examples: int = 20_000,
    seed: int = 0,
) -> DomainClassifier:
    """Train a classifier on up to roughly ``max_examples`` rows of ``text`` and ``domain``.

    Rows with a null or unlisted domain are ignored, and domains with no words are dropped.
    """
    domain_id = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    examples_df = labeled_df.select(
        col("text").cast("string"), domain_id.alias("place")
    )
    examples_df = bounded_sample(
        examples_df.filter("place >= 0"), max_examples, ["text"], seed
    )
    n_bins = len(domains) << _BUCKET_BITS

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            words = Words(batch["text"], LOWER_CASED)
            domain_ids = np.repeat(batch["place"].to_numpy(), words.counts)
            yield np.bincount(
                domain_ids << _BUCKET_BITS | _buckets(words), minlength=n_bins
            )

    counts = tree_sum(examples_df, count_words, n_bins).reshape(len(domains), -1)
    non_empty = counts.sum(axis=1) > 0
    totals = counts[non_empty].sum(axis=1, keepdims=True)
    likelihoods = counts[non_empty] / totals + _PRIOR_WORDS / totals.min(initial=np.inf)
    observed_domains = tuple(
        domain for domain, has_words in zip(domains, non_empty) if has_words
    )
    return DomainClassifier(observed_domains, np.log(likelihoods).astype(np.float32))


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> (64 - _BUCKET_BITS)).view(np.int64)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient ``steps`` from an initial rate of 1.

    ``wanted`` and ``expected`` hold the target and expected token counts per domain. They differ
    when the rate bounds make a target infeasible.
    """

    classifier: DomainClassifier
    max_rate: float
    wanted: dict[str, float]
    expected: dict[str, float]
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the steps with Nesterov momentum, clipping rates to their bounds after each."""
        rates = prev_rates = np.ones(len(posteriors))
        for i, step in enumerate(self.steps):
            lookahead = rates + _momentum(i) * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
        return rates


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> Mixture:
    """Fit rates up to ``max_rate`` that split ``total_tokens`` across domains per ``targets``.

    By default the corpus size is preserved. Targets are normalized over the classifier's domains;
    if none of these has a weight, all rates stay at 1. Fitting stops when every domain's error is
    within ``tolerance`` times the token budget, when progress stalls, or after ``max_steps``.
    A warning is logged if the targets are not met.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError(f"target weights cannot be negative: {dict(targets)}")
    domains = classifier.domains
    mixture = Mixture(classifier, max_rate, {}, {})
    weights = np.array([targets.get(domain, 0) for domain in domains], float)
    if not weights.sum():
        return mixture
    posteriors_df = checkpoint(
        documents.select(_sampling_rates(mixture).alias("own")).select("own.*")
    )
    available = totals = prev_totals = _expected_tokens(posteriors_df, mixture)
    target_totals = (
        weights
        / weights.sum()
        * (available.sum() if total_tokens is None else total_tokens)
    )
    max_error = tolerance * target_totals.sum()
    while (
        np.abs(totals - target_totals).max() > max_error
        and len(mixture.steps) < max_steps
    ):
        # Totals are linear in the rates, so the lookahead needs no extra pass. Dividing by the
        # available tokens preconditions the problem so that a step size of 1 is safe.
        lookahead = totals + _momentum(len(mixture.steps)) * (totals - prev_totals)
        step = (lookahead - target_totals) / np.maximum(available, 1)
        mixture = replace(mixture, steps=(*mixture.steps, step))
        prev_totals = totals
        totals = _expected_tokens(posteriors_df, mixture)
        if (
            max(np.abs(totals - prev_totals).max(), np.abs(totals - lookahead).max())
            < max_error / 10
        ):
            break
    token_counts = {"wanted": target_totals.tolist(), "expected": totals.tolist()}
    mixture = replace(
        mixture,
        **{key: dict(zip(domains, counts)) for key, counts in token_counts.items()},
    )
    if np.abs(totals - target_totals).max() > max_error:
        log.warning(
            "the mixture reaches %s tokens instead of %s",
            mixture.expected,
            mixture.wanted,
        )
    return mixture


def plan_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return ``n_tokens``, top ``domain``, ``posteriors``, ``rate`` and ``copies`` per document.

    ``copies`` is the rate, stochastically rounded using a hash of the ID, text and seed, so
    duplicate rows get the same count. A null or empty text has no tokens, a null domain and a rate
    of 0. Ties resolve to the first domain.
    """
    rates_df = documents.select("doc_id", "text", _sampling_rates(mixture).alias("own"))
    domains = lit(list(mixture.classifier.domains)).cast("array<string>")
    posteriors = col("own.posteriors")
    top_domain = get(
        domains, array_position(posteriors, array_max(posteriors)).cast("int") - 1
    )
    return rates_df.select(
        "doc_id",
        "own.n_tokens",
        when(col("own.n_tokens") > 0, top_domain).alias("domain"),
        map_from_arrays(domains, posteriors).alias("posteriors"),
        "own.rate",
        _sample_copy_count(col("own.rate"), seed).alias("copies"),
    )


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the corpus using the copy counts from ``plan_mixture``, adding a ``copy`` index.

    All input columns are preserved. If ``copy`` exists, the new column gets leading underscores.
    """
    rate_col = unique_column_name(documents, "rate")
    copy_col = unique_column_name(documents, "copy")
    rates_df = documents.withColumn(rate_col, _sampling_rates(mixture)["rate"])
    repeats = array_repeat(lit(0), _sample_copy_count(col(rate_col), seed))
    copy_index = explode(transform(repeats, lambda _, i: i))
    return rates_df.withColumn(copy_col, copy_index).drop(rate_col)


def _sampling_rates(mixture: Mixture) -> Column:
    def compute_rates(texts: pa.Array) -> pa.Array:
        n_tokens, posteriors = mixture.classifier.memberships(texts)
        rates = np.where(n_tokens > 0, mixture.rates(posteriors), 0)
        return arrays.to_struct_array(
            n_tokens=n_tokens, posteriors=_matrix_to_list_array(posteriors), rate=rates
        )

    return apply_to_texts(
        compute_rates,
        "n_tokens long, posteriors array<double>, rate double",
        col("text"),
    )


def _expected_tokens(posteriors_df: DataFrame, mixture: Mixture) -> np.ndarray:
    n_domains = len(mixture.classifier.domains)

    def sum_domain_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            posteriors = (
                batch["posteriors"].flatten().to_numpy().reshape(len(batch), n_domains)
            )
            yield (
                mixture.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors

    return tree_sum(posteriors_df, sum_domain_tokens, n_domains)


def _momentum(step: int) -> float:
    return max(step - 1, 0) / (step + 2)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_draw = seeded_hash(["doc_id", "text"], seed, "mixture") / float(
        2**HASH_BITS
    )
    return floor(rate + uniform_draw).cast("int")
