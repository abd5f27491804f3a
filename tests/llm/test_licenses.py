"""Tests that license scans count every base phrase and detect reworded notices."""

import re

from casecast.llm.license_templates import Template
from casecast.llm.licenses import LicenseScanConfig, find_license_spans, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_sorted, prose

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def searched(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = {
        start: label
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_base_phrases_match_brute_force_search(spark):
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license.",
        "all_rights",
        "reserved",
        "byé",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        "cc by",
        *(prose(seed, seed, fragments) for seed in range(60)),
    ]
    rows = collect_sorted(scan_licenses(make_documents_df(spark, texts)))
    actual = [
        (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows
    ]
    assert actual == list(map(searched, texts))
    assert all(
        set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in rows
    )


def test_adjacent_alignment_diagonals_merge_into_one_verified_span(spark):
    words = [f"term{i}" for i in range(30)]
    reworded = [*words[:9], "inserted", *words[9:20], *words[21:]]
    reordered = [*words[20:], *words[10:20], *words[:10]]
    texts = [
        f"{prose(0, 12)} {' '.join(variant)} {prose(1, 12)}"
        for variant in (reworded, reordered)
    ]
    config = LicenseScanConfig([Template("house", " ".join(words))])
    (span,) = find_license_spans(make_documents_df(spark, texts), config).collect()
    assert (span.doc_id, span.label, span.first_word, span.n_words) == (
        0,
        "house",
        12,
        30,
    )
    assert span.score == 1 - 2 / 30
