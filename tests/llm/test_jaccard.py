"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from casecast.llm.components import connected_components
from casecast.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from casecast.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    prose,
    ngrams,
    tokenize,
)
from tests.support import to_sorted_rows

CHAIN_WORDS = prose("chain", 200).split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(apply_random_edits(prose(seed % 4, 120), seed % 7, seed) for seed in range(70)),
    *(f"{prose('shared', 60)} {prose(seed, seed % 20)}" for seed in range(100, 140)),
    *(" ".join(CHAIN_WORDS[start : start + 100]) for start in range(0, 100, 10)),
    # Sharing 3 of 4 shingles is exactly at the similarity threshold; 2 of 3 is below it.
    *("p q r s t u v w", "p q r s t u v", "p q r s t u"),
]


def shingles(text):
    words = tokenize(text, lower=True)
    return set(ngrams(words, min(5, len(words)))) if words else set()


SHINGLE_SETS = [shingles(text) for text in TEXTS]
SIMILAR_PAIRS = [
    (left_id, right_id)
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(SHINGLE_SETS), 2
    )
    if left_set and 100 * len(left_set & right_set) >= 75 * len(left_set | right_set)
]


def find_component_roots():
    roots = list(range(len(TEXTS)))
    for left_id, right_id in SIMILAR_PAIRS:
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(class_floors=(3, 12), cell_shingles=600, shard_bytes=8_000),
    ],
    ids=["usual", "combinations in many cells"],
)
def test_components_and_links_match_brute_force(spark, similarity):
    join = JaccardJoin(make_documents_df(spark, TEXTS), similarity)
    actual = [
        (row.n_shingles, row.component_id) for row in collect_sorted(join.components())
    ]
    assert actual == list(zip(map(len, SHINGLE_SETS), find_component_roots()))
    representative_pairs = [
        pair
        for pair in SIMILAR_PAIRS
        if all(SHINGLE_SETS.index(SHINGLE_SETS[n]) == n for n in pair)
    ]
    assert to_sorted_rows(join.links().select("left_id", "right_id")) == to_sorted_rows(
        representative_pairs
    )


def test_deduplication_keeps_lowest_id_per_component(spark):
    deduplicated = collect_sorted(drop_near_duplicates(make_documents_df(spark, TEXTS)))
    assert [row.doc_id for row in deduplicated] == sorted(set(find_component_roots()))


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(100), 100)
    edges_df = create_literal_df(
        spark, [*zip(path, path[1:]), (201, 200), (7, 7)], "a long, b long"
    )
    expected = [*((node, 0) for node in range(1, 100)), (201, 200)]
    assert to_sorted_rows(connected_components(edges_df)) == to_sorted_rows(expected)
