"""Scan documents for license notices using diagonal voting.

Every word k-gram in the corpus is joined to its positions in the templates. Hits from a real
notice share a *diagonal* (document position minus template position), which shifts slightly with
each inserted or deleted word. Votes are aggregated per diagonal, nearby diagonals are merged into
bands, and each band with enough votes is verified by word-level alignment against its template.

Each hit includes a few words of context, so the texts are read once and only hits are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lag,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from casecast.llm.documents import text_or_empty
from casecast.llm.kernels import arrays
from casecast.llm.kernels.alignment import find_best_alignments
from casecast.llm.kernels.words import ALPHANUMERIC, Words
from casecast.llm.license_templates import BASE_PHRASES, LICENSE_WORDINGS, Template
from casecast.llm.tasks import map_chunks
from casecast.operators.joins import broadcast_if_small
from casecast.sources.tables import create_literal_df
from casecast.storage.workspace import checkpoint

_SPAN_SCHEMA = "label string, base boolean, exact boolean, first_word long, n_words long, score double"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates and matching thresholds for a license scan.

    ``edit_share`` is the maximum edit distance as a fraction of the template's word count.
    Templates shorter than ``exact_below`` words must match exactly, since changing one word can
    name a different license. Words more than ``context_words`` away from every matching k-gram
    count as mismatches.
    """

    templates: Sequence[Template] = (*BASE_PHRASES, *LICENSE_WORDINGS)
    gram_words: int = 3
    edit_share: float = 0.2
    exact_below: int = 8
    context_words: int = 6


def find_license_spans(
    documents: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return one row per verified license span.

    Columns are ``doc_id``, ``label``, ``base``, ``first_word``, ``n_words`` and ``score``.
    Words are alphanumeric runs, indexed from 0, with A-Z lowercased. The score is 1 minus the edit
    distance per template word. Among fuzzy matches at one location, only the top-scoring are kept.
    """
    hits_df, spans_df = _find_hits_and_spans(documents, config)
    doc_rows_df = hits_df.filter("template IS NULL").select("row", "doc_id")
    return doc_rows_df.join(spans_df, "row").drop("row", "exact")


def scan_licenses(
    documents: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Summarize ``find_license_spans`` for every input row, including duplicates.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the base phrases; then ``labels``, the best ``score`` and ``n_spans`` over all spans. Labels
    are deduplicated, sorted and comma-separated. A text with no spans, such as a null or empty one,
    gets null positions, empty labels and a score of 0.
    """
    hits_df, spans_df = _find_hits_and_spans(documents, config)

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    base_start = when(col("base"), col("first_word"))
    summary_df = spans_df.groupBy("row").agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_distinct(when(col("base"), col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("score").alias("score"),
        count("*").alias("n_spans"),
    )
    doc_rows_df = hits_df.filter("template IS NULL").select("row", "doc_id", "n_words")
    defaults = {
        "n_base": 0,
        "base_labels": "",
        "labels": "",
        "score": 0.0,
        "n_spans": 0,
    }
    return doc_rows_df.join(summary_df, "row", "left").fillna(defaults).drop("row")


class _Pattern:
    """A template compiled to word hashes, with its edit budget and the implied minimum votes."""

    def __init__(self, template: Template, config: LicenseScanConfig):
        self.template = template
        self.words = Words(pa.array([template.text]), ALPHANUMERIC).hashes.view(
            np.int64
        )
        if not len(self.words):
            raise ValueError(f"the template {template} has no words")
        self.gram_words = min(config.gram_words, len(self.words))
        requires_exact = template.base or len(self.words) < config.exact_below
        self.edits = 0 if requires_exact else int(config.edit_share * len(self.words))
        self.grams = np.lib.stride_tricks.sliding_window_view(
            self.words, self.gram_words
        ).tolist()
        self.least_votes = max(len(self.grams) - self.edits * self.gram_words, 1)

    def spans(self, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (start, length, score) per match, zeroing fuzzy matches in ``words`` in place."""
        while True:
            alignment = find_best_alignments(
                self.words[None], np.array([len(self.words)]), words[None]
            )
            distance, start, end = (int(value[0]) for value in alignment)
            if distance > self.edits or start == end:
                return
            yield start, end - start, 1 - distance / len(self.words)
            if not self.edits:
                return
            words[start:end] = 0


def _find_hits_and_spans(
    documents: DataFrame, config: LicenseScanConfig
) -> tuple[DataFrame, DataFrame]:
    patterns = [_Pattern(template, config) for template in config.templates]
    hits_df = checkpoint(_find_kgram_hits(documents, patterns, config.context_words))
    bands_df = _group_diagonal_bands(hits_df.filter("template IS NOT NULL"))
    spans_df = map_chunks(
        bands_df, partial(_verify_bands, patterns), f"row long, {_SPAN_SCHEMA}"
    )
    window = Window.partitionBy("row").orderBy("first_word")
    window = window.rangeBetween(-config.context_words, config.context_words)
    best_score = F.max(when(~col("exact"), col("score"))).over(window)
    return hits_df, spans_df.withColumn("best", best_score).filter(
        "exact OR score = best"
    ).drop("best")


def _hash_words(piece: pa.RecordBatch) -> dict:
    words = Words(piece["text"], ALPHANUMERIC)
    hashes = arrays.to_list_array(words.hashes.view(np.int64), words.edges)
    return {"doc_id": piece["doc_id"], "words": hashes}


def _find_kgram_hits(
    documents: DataFrame, patterns: list[_Pattern], context_words: int
) -> DataFrame:
    """Return one row per template k-gram hit, plus one row per document with a null template."""
    template_grams_df = create_literal_df(
        documents.sparkSession,
        (
            (template_id, position, gram, pattern.edits, pattern.least_votes)
            for template_id, pattern in enumerate(patterns)
            for position, gram in enumerate(pattern.grams)
        ),
        "template int, place int, words array<long>, edits int, least_votes int",
    )
    sizes = sorted({pattern.gram_words for pattern in patterns}) or [1]

    def gram_hash_sql(size: int, start: str) -> str:
        words = ", ".join(f"words[{start} + {offset}]" for offset in range(size))
        return f"if({start} >= 0 AND {start} + {size} <= size(words), xxhash64({words}), NULL)"

    join_key_sql = f"coalesce({', '.join(gram_hash_sql(size, '0') for size in reversed(sizes))}) AS gram"
    template_grams_df = template_grams_df.selectExpr(
        "* EXCEPT (words)", join_key_sql, "size(words) AS gram_words"
    )

    texts_df = documents.select("doc_id", text_or_empty())
    words_df = map_chunks(
        texts_df, _hash_words, f"doc_id {texts_df.dtypes[0][1]}, words array<long>"
    )
    starts_df = words_df.withColumn("row", monotonically_increasing_id()).selectExpr(
        "*", "explode(sequence(-1, size(words) - 1)) AS start"
    )
    stack_sql = f"stack({len(sizes)}, {', '.join(f'{size}, {gram_hash_sql(size, "start")}' for size in sizes)})"
    grams_df = starts_df.selectExpr("*", f"{stack_sql} AS (size, gram)")
    joined_df = grams_df.join(broadcast_if_small(template_grams_df), "gram", "left")
    radius_sql = f"if(edits = 0, 0, {context_words})"
    context_start_sql = f"greatest(start - {radius_sql}, 0)"
    return joined_df.filter(
        f"template IS NOT NULL OR (start = -1 AND size = {sizes[0]})"
    ).selectExpr(
        "row",
        "doc_id",
        "bigint(size(words)) AS n_words",
        "template",
        "edits",
        "least_votes",
        "start - place AS diagonal",
        f"{context_start_sql} AS first",
        f"slice(words, {context_start_sql} + 1, start + gram_words + {radius_sql} - {context_start_sql}) AS context",
    )


def _group_diagonal_bands(hits_df: DataFrame) -> DataFrame:
    """Merge diagonals whose gaps fit the edit budget into bands; keep those with enough votes."""
    group_keys = ["row", "template", "edits", "least_votes"]
    votes = collect_list(struct("first", "context")).alias("votes")
    diagonals_df = (
        hits_df.repartition("row").groupBy(*group_keys, "diagonal").agg(votes)
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    flagged_df = diagonals_df.withColumn("apart", gap > col("edits"))
    grouped = flagged_df.withColumn("band", count_if("apart").over(window)).groupBy(
        *group_keys, "band"
    )
    bands_df = grouped.agg(flatten(collect_list("votes")).alias("votes"))
    return bands_df.filter("size(votes) >= least_votes").select(
        "row", "template", "votes"
    )


def _verify_bands(patterns: list[_Pattern], bands: pa.RecordBatch) -> dict:
    spans = []
    for band in bands.to_pylist():
        pattern, votes = patterns[band["template"]], band["votes"]
        offset = min(vote["first"] for vote in votes)
        words = np.zeros(
            max(vote["first"] + len(vote["context"]) for vote in votes) - offset, "i8"
        )
        for vote in votes:
            words[vote["first"] - offset :][: len(vote["context"])] = vote["context"]
        metadata = (
            band["row"],
            pattern.template.label,
            pattern.template.base,
            not pattern.edits,
        )
        spans += [
            (*metadata, offset + start, *rest) for start, *rest in pattern.spans(words)
        ]
    column_names = ["row", *(field.split()[0] for field in _SPAN_SCHEMA.split(", "))]
    return {name: [span[i] for span in spans] for i, name in enumerate(column_names)}
