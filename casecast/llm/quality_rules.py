"""Rule-based quality filtering, with per-group outlier detection on text statistics.

Two fixed rules reject documents that are too short or too repetitive. The rest are compared with
robust estimates for their language and source, so no threshold needs tuning per language.
Everything is a Spark SQL expression; no Python runs on the executors, and only statistics are
shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from casecast.llm.documents import filter_by_lookup, text_or_empty
from casecast.llm.robust import chi_square_quantile, fit_mcd, with_squared_distance
from casecast.storage.workspace import checkpoint

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Feature expressions, each with the standard deviation expected in ordinary prose. Square roots
# stabilise the variance of rare-character ratios across short and long texts.
_OUTLIER_FEATURES = (
    ("ln(word_chars / n_words)", 0.08),
    ("sqrt(n_symbols / word_chars)", 0.035),
    ("sqrt(n_capitals / word_chars)", 0.07),
    ("sqrt(n_non_letters / word_chars)", 0.07),
    ("n_repeat_words / n_words", 0.15),
    ("n_dup_lines / n_lines", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection.

    Each estimate is fitted on the most concentrated ``support`` fraction of a group. A document is
    an outlier if its squared distance exceeds the ``quantile`` of the chi-square distribution. A
    (language, source) group with fewer than ``least_peers`` documents falls back to the estimate
    for its language, and a rare language to the estimate for the whole corpus.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    support: float = 0.6
    quantile: float = 0.9999
    least_peers: int = 30


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute statistics and quality flags for documents that also have ``lang`` and ``source``.

    Returns ``doc_id``, the ``COUNT_COLUMNS`` of ``text_statistics``, ``base_failed`` (rejected by
    a fixed rule), ``kept`` and the Mahalanobis ``distance``. Documents that fail the fixed rules,
    including null and empty texts, are excluded from the estimates and get a null distance. A null
    language or source forms its own group. Duplicate rows are all counted and get the same result.
    If the whole corpus has too few documents for an estimate, only the fixed rules apply.
    """
    return _apply_quality_rules(documents, rules).drop("content")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    rejected_df = (
        _apply_quality_rules(documents, rules)
        .filter("NOT kept")
        .select("doc_id", "content")
    )
    join_keys = {
        "doc_id": col("doc_id"),
        "content": _hash_columns("text", "lang", "source"),
    }
    return filter_by_lookup(
        documents, checkpoint(rejected_df.distinct()), join_keys, "anti"
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` those in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """

    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _evaluate_once(_trigrams(words), _count_repeated_words),
            "n_lines": size(lines),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_non_letters": count_matching_chars(r"[^\p{L}\s\p{M}]+"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda x: func(x))[0]


def _trigrams(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return transform(
        first_words, lambda word, i: xxhash64(word, words[i + 1], words[i + 2])
    )


def _count_repeated_words(grams: Column) -> Column:
    def find_duplicate_positions(sorted_grams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_gram, next_gram = (
                get(sorted_grams, i + offset)["gram"] for offset in (-1, 1)
            )
            return (entry["gram"] == prev_gram) | (entry["gram"] == next_gram)

        return F.filter(sorted_grams, is_duplicate)["at"]

    indexed_grams = transform(
        grams, lambda gram, i: struct(gram.alias("gram"), i.alias("at"))
    )
    starts = _evaluate_once(sort_array(indexed_grams), find_duplicate_positions)
    covered_positions = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
    all_distinct = size(array_distinct(grams)) == size(grams)
    return when(all_distinct, 0).otherwise(size(array_distinct(covered_positions)))


def _hash_columns(*names: str) -> Column:
    parts = (
        part for name in names for part in (isnull(name), col(name).cast("string"))
    )
    return xxhash64(lit(len(names)), *parts)


def _compute_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each document's counts, outlier features and group keys (most specific first)."""
    counts_df = documents.select(
        "doc_id",
        _hash_columns("text", "lang", "source").alias("content"),
        array(
            _hash_columns("lang", "source"), _hash_columns("lang"), _hash_columns()
        ).alias("groups"),
        inline(array(text_statistics(text_or_empty()))),
    )
    base_failed = (col("n_words") < max(rules.least_words, 1)) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * col("n_words")
    )
    features = (
        when(~base_failed, expr(sql)).alias(f"x{i}")
        for i, (sql, _) in enumerate(_OUTLIER_FEATURES)
    )
    return counts_df.select(
        "doc_id",
        "content",
        "groups",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        *features,
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    metrics_df = checkpoint(_compute_metrics(documents, rules))
    noise_stds = [std for _, std in _OUTLIER_FEATURES]
    points = metrics_df.filter("NOT base_failed").withColumn("group", explode("groups"))
    estimates = fit_mcd(points, noise_stds, rules.support, rules.least_peers)

    for level in (0, 1):
        fitted_groups = estimates.select(col("group").alias(f"fitted_{level}"))
        metrics_df = metrics_df.join(
            fitted_groups, col("groups")[level] == col(f"fitted_{level}"), "left"
        )
    assigned_df = metrics_df.withColumn(
        "group", coalesce("fitted_0", "fitted_1", col("groups")[2])
    )
    scored_df = with_squared_distance(
        assigned_df.join(estimates, "group", "left"), len(noise_stds)
    )
    is_outlier = col("squared_distance") > chi_square_quantile(
        rules.quantile, len(noise_stds)
    )
    passes_rules = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    distance = sqrt("squared_distance").alias("distance")
    return scored_df.select(
        "doc_id",
        "content",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        distance,
    )
