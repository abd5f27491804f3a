"""Tests that benchmark matching meets the target recall and reports exact edit distances."""

from casecast.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
)
from casecast.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    prose,
)

BENCHMARK_ITEMS = [prose(f"item{i}", 10 + 3 * i) for i in range(15)]


def make_benchmark_df(spark, items):
    return create_literal_df(spark, list(enumerate(items)), "item_id long, text string")


def min_substring_edit_distance(item, text):
    """Return the minimum word-level edit distance between the item and any span of the text."""
    row = [0] * (len(text.split()) + 1)
    for i, item_word in enumerate(item.split(), start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(text.split()):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def test_finds_edited_items_with_exact_edit_distances(spark):
    texts, expected = [], {}
    for doc_id in range(240):
        item = BENCHMARK_ITEMS[doc_id % 15]
        max_edits = len(item.split()) // 5
        edited_item = apply_random_edits(
            item, (0, 1, max_edits, 3 * max_edits)[doc_id % 4], doc_id
        )
        texts.append(
            f"{prose(doc_id, doc_id % 30)} {edited_item} {prose(doc_id + 999, doc_id % 7)}"
        )
        if (distance := min_substring_edit_distance(item, texts[-1])) <= max_edits:
            expected[doc_id, doc_id % 15] = distance
    matches_df = find_benchmark_matches(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        SearchConfig(part_bytes=2_000),
    )
    actual = {
        (row.doc_id, row.item_id): row.edit_distance for row in matches_df.collect()
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected)
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)


def test_ignores_case_and_punctuation_and_breaks_ties_by_lowest_item_id(spark):
    texts = [prose(1), f"Q: {BENCHMARK_ITEMS[2].upper().replace(' ', ', ')}?", "yes"]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(
        spark, ["yes", BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[2]]
    )
    flags = [
        (row.n_items, row.item_id)
        for row in collect_sorted(flag_contamination(docs_df, benchmark_df))
    ]
    assert flags == [(0, None), (2, 1), (0, None)]
    assert [
        row.doc_id for row in collect_sorted(drop_contaminated(docs_df, benchmark_df))
    ] == [0, 2]
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 3
