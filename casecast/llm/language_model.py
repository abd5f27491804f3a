"""Score documents with a GRU language model trained on the corpus itself.

The network predicts symbols: the most frequent tokens each get their own, and all other tokens
are hashed into out-of-vocabulary (OOV) buckets by their first two bytes. Within a bucket, a token's
probability is proportional to its training count. This keeps the network size fixed, while the
vocabulary grows with the corpus and stays distributed across the cluster.

Training runs for one epoch, split into rounds. In each round, every task trains on its own
partition from the shared weights, and the results are averaged. Only weights are transferred.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, pmod

from casecast.functions.hashing import seeded_hash
from casecast.llm.documents import text_or_empty
from casecast.llm.kernels import arrays
from casecast.llm.kernels.gru import Gru, Trainer
from casecast.llm.kernels.words import LOWER_CASED, Words
from casecast.llm.shards import SHARD_BYTES, ShardKeys, Shards, GlobalCounts
from casecast.llm.tasks import checkpoint_and_clean_shuffles, tree_sum

# A token is a hash whose low bits encode its OOV bucket.
_OOV_BUCKETS = 256
_EOS_TOKEN = np.uint64(0x9E3779B97F4A7C00)
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. The learning rate decays linearly across rounds."""

    network: Gru = Gru()
    rounds: int = 3
    learning_rate: float = 0.02
    window: int = 16
    lanes: int = 256
    seed: int = 0
    shard_bytes: int = SHARD_BYTES


@dataclass(frozen=True)
class _Vocabulary:
    """Token-to-symbol mapping, with per-symbol counts and total and distinct token counts."""

    frequent: arrays.HashIndex
    frequent_symbols: np.ndarray
    symbol_counts: np.ndarray
    tokens: int
    distinct: int

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        symbols = (tokens % np.uint64(_OOV_BUCKETS)).view(np.int64)
        found, indices = self.frequent.find(tokens)
        symbols[found] = self.frequent_symbols[indices]
        return symbols


def score_likelihood(
    documents: DataFrame, held_out: Column, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents that aren't ``held_out``, then score every document's full text.

    Texts are split on ASCII whitespace, with A-Z lowercased and an EOS token appended; a null or
    empty text has only the EOS token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (seen in training), ``train_tokens``, and two log10 probabilities: ``base_score`` from a unigram
    model with add-0.5 smoothing, and the network's ``score``, along with its ``perplexity``.

    Unseen tokens get a count of 1. Duplicate rows all contribute to training, while rows with a
    null ``held_out`` are excluded. If there are no training rows, the untrained network is used.
    """
    if training.network.symbols <= _OOV_BUCKETS:
        raise ValueError(f"the network needs more than {_OOV_BUCKETS} symbols")
    texts_df = documents.select("doc_id", text_or_empty(), held_out.alias("held_out"))
    shards = Shards(texts_df, training.shard_bytes)
    blocks = checkpoint_and_clean_shuffles(shards.send(_count_training_tokens))
    vocabulary = _build_vocabulary(
        checkpoint_and_clean_shuffles(shards.table(blocks).filter("total > 0")),
        training.network,
    )
    weights = _train(texts_df.filter("NOT held_out"), vocabulary, training)
    score_fn = partial(_score_shard, training.network, weights, vocabulary)
    schema = f"doc_id {texts_df.dtypes[0][1]}, held_out boolean, {_SCORES_SCHEMA}"
    scored_df = shards.apply(score_fn, schema, shards.totals(blocks, np.int64))
    return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, LOWER_CASED)
    bucket_mask = np.uint64(_OOV_BUCKETS - 1)
    tokens = np.insert(
        words.hashes & ~bucket_mask | words.prefixes(2) & bucket_mask,
        words.edges[1:],
        _EOS_TOKEN,
    )
    return tokens, words.edges + np.arange(len(words.edges))


def _count_training_tokens(shard: pa.Table) -> ShardKeys:
    tokens, offsets = _tokenize(shard["text"])
    unique_tokens, counts = arrays.unique_counts(tokens)
    is_held_out = np.repeat(
        shard["held_out"].fill_null(True).to_numpy(), np.diff(offsets)
    )
    held_out_tokens, held_out_counts = arrays.unique_counts(tokens[is_held_out])
    counts[np.searchsorted(unique_tokens, held_out_tokens)] -= held_out_counts
    return ShardKeys(unique_tokens, unique_tokens, counts)


def _build_vocabulary(counts_df: DataFrame, network: Gru) -> _Vocabulary:
    top_rows = (
        counts_df.orderBy(desc("total"), "label")
        .limit(network.symbols - _OOV_BUCKETS)
        .collect()
    )
    tokens, totals = np.array(top_rows, np.int64).reshape(-1, 2).T
    buckets_df = counts_df.groupBy(pmod("label", lit(_OOV_BUCKETS))).agg(
        F.sum("total"), count("*")
    )
    bucket_ids, bucket_totals, n_distinct = (
        np.array(buckets_df.collect(), np.int64).reshape(-1, 3).T
    )

    # Reserve one count per bucket for unseen tokens.
    symbol_counts = np.zeros(network.symbols, np.int64)
    symbol_counts[:_OOV_BUCKETS] = 1
    symbol_counts[bucket_ids] += bucket_totals
    np.subtract.at(symbol_counts, tokens % _OOV_BUCKETS, totals)
    symbol_counts[_OOV_BUCKETS:][: len(totals)] = totals
    order = np.argsort(tokens.astype(np.uint64))
    index = arrays.HashIndex(tokens.astype(np.uint64)[order])
    return _Vocabulary(
        index,
        _OOV_BUCKETS + order,
        symbol_counts,
        int(bucket_totals.sum()),
        int(n_distinct.sum()),
    )


def _train(
    train_df: DataFrame, vocabulary: _Vocabulary, training: TrainingConfig
) -> np.ndarray:
    weights = training.network.initial(vocabulary.symbol_counts, training.seed)
    assigned_round = (
        seeded_hash(["doc_id", "text"], training.seed, "rounds") % training.rounds
    )
    for round_index in range(training.rounds):
        learning_rate = training.learning_rate * (1 - round_index / training.rounds)
        train_fn = partial(_learn, training, learning_rate, weights, vocabulary)
        weighted_sum = tree_sum(
            train_df.filter(assigned_round == round_index).select("text"),
            train_fn,
            len(weights) + 1,
        )
        if weighted_sum[-1]:
            weights = (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
    return weights


def _learn(
    training: TrainingConfig,
    rate: float,
    weights: np.ndarray,
    vocabulary: _Vocabulary,
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Train on one partition and yield ``[*weights, 1] * n_tokens`` for weighted averaging."""
    trainer = Trainer(training.network, weights, rate, training.window, training.lanes)
    n_tokens = 0
    for batch in pieces:
        tokens, offsets = _tokenize(batch["text"])
        trainer.learn(vocabulary.symbols(tokens), offsets)
        n_tokens += len(tokens)
    yield np.append(trainer.vector, 1.0) * n_tokens


def _score_shard(
    network: Gru,
    weights: np.ndarray,
    vocabulary: _Vocabulary,
    shard: pa.Table,
    totals: GlobalCounts,
) -> dict:
    tokens, offsets = _tokenize(shard["text"])
    unique_tokens, token_ids = arrays.factorize(tokens)
    symbols = vocabulary.symbols(unique_tokens)
    counts = totals.counts
    unigram_probs = (counts + 0.5) / (
        vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)
    )
    within_symbol_probs = np.maximum(counts, 1) / vocabulary.symbol_counts[symbols]

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return arrays.reduce_rows(np.add, values[token_ids], offsets)

    symbol_log_probs = network.log_likelihoods(
        weights, symbols[token_ids], offsets
    ) / math.log(10)
    return {
        "doc_id": shard["doc_id"],
        "held_out": shard["held_out"],
        "n_tokens": np.diff(offsets),
        "n_known": sum_per_document(np.minimum(counts, 1)),
        "train_tokens": np.full(len(shard), vocabulary.tokens),
        "base_score": sum_per_document(np.log10(unigram_probs)),
        "score": symbol_log_probs + sum_per_document(np.log10(within_symbol_probs)),
    }
