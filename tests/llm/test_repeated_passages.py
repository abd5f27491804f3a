"""Tests for repeated-passage removal against brute-force n-gram counting."""

from collections import Counter

import pytest

from casecast.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    prose,
    ngrams,
    tokenize,
)

PASSAGE = prose("passage", 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{prose(n, n)}\n{apply_random_edits(PASSAGE, n % 3, n)}\t{prose(n + 50, 9)}"
        for n in range(20)
    ),
    *(f"start{n} {prose(f'edge{n // 2}', 34 + n // 2)} end{n}" for n in range(4)),
    *(prose(seed, 60, ["x", "y", "z"]) for seed in range(10)),
    f"{prose('own', 40)} between {prose('own', 40)}",
    "again " * 36,
    PASSAGE.upper(),
]


def expected_deduplicated_words(window):
    words_by_doc = [tokenize(text) for text in TEXTS]
    counts = Counter(ngram for words in words_by_doc for ngram in ngrams(words, window))
    for words in words_by_doc:
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, window))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield len(words), len(removed_positions), [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize(
    "window, shard_bytes", [(35, 2**20), (35, 1_500), (6, 1_500), (1, 5_000)]
)
def test_removes_exactly_the_words_in_repeated_ngrams(spark, window, shard_bytes):
    rows = collect_sorted(
        find_repeated_passages(make_documents_df(spark, TEXTS), window, shard_bytes)
    )
    actual = [(row.n_words, row.n_removed, tokenize(row.text)) for row in rows]
    assert actual == list(expected_deduplicated_words(window))
    assert all(sum(span.n_words for span in row.spans) == row.n_removed for row in rows)


def test_preserves_whitespace_and_drops_emptied_documents(spark):
    texts = [f"Title\n\n{PASSAGE}\nlast  line", PASSAGE, None, ""]
    rows = collect_sorted(remove_repeated_passages(make_documents_df(spark, texts)))
    assert [row[:2] for row in rows] == [(0, "Title\n\nlast  line"), (2, None), (3, "")]
