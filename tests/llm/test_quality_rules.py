"""Tests for quality rules: exact counts, per-language outlier detection and no Python UDFs."""

import re
from collections import Counter

from pyspark.sql.functions import col

from casecast.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
    text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents_df,
    collect_sorted,
    prose,
    ngrams,
    tokenize,
)
from tests.support import get_physical_plan


def counted(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigram_counts = Counter(ngrams(words, 3))
    starts = [
        start
        for start, trigram in enumerate(ngrams(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeated_words = len({start + offset for start in starts for offset in range(3)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_counts_and_base_rules_match_reference_implementation(spark):
    fragments = ["a", "b\n", "<é>", "\n", "#😀", "a\r\n", "x y"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 49),
        prose(0, 50),
        *(prose(n, 4 * n, fragments) for n in range(40)),
    ]
    rows = collect_sorted(evaluate_quality(make_documents_df(spark, texts)))
    actual = [
        tuple(row[name] for name in (*COUNT_COLUMNS, "base_failed")) for row in rows
    ]
    assert actual == list(map(counted, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_outlier_detection_is_per_language_and_robust_to_masking(spark):
    compounds = [word * 3 for word in WORDS]
    inliers = [prose(n) for n in range(80)] + [
        prose(n, 80, compounds) for n in range(60)
    ]
    outliers = [prose(n).upper().replace(" ", "#$ ") for n in range(20)] + [
        prose(0, 80, compounds)
    ]
    langs = ["en"] * 80 + ["de"] * 60 + ["en"] * 21
    rows = collect_sorted(
        filter_by_quality(make_documents_df(spark, inliers + outliers, langs))
    )
    assert [row.doc_id for row in rows] == list(range(140))


def test_text_statistics_use_no_python_udfs(spark):
    plan = get_physical_plan(
        make_documents_df(spark, ["a"]).select(text_statistics(col("text")))
    )
    assert not re.search("Python|Arrow|Pandas", plan)
