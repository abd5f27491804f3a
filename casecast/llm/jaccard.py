"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus. A shingle that occurs once cannot match, so keep only
   documents made up mostly of shared shingles, index only those, and deduplicate identical sets.
2. Build each set's signatures from its extended prefix: individual rare shingles and combinations
   of frequent ones. Sets that share a signature are candidates.
3. Group sets that are likely to be similar into *cells* of bounded size. Spark joins cells rather
   than sets on their signatures, and a task verifies the candidates of each cell pair exactly.

For connected components, each cell is first compared with one partner, and then only cells not yet
in the same component are compared. The cost of a near-duplicate cluster is therefore linear in its
size rather than quadratic.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from casecast.llm.components import connected_components
from casecast.llm.documents import filter_by_lookup, text_or_empty
from casecast.llm.kernels import arrays
from casecast.llm.kernels.sets import PrefixScheme, intersection_sizes, spanning_stars
from casecast.llm.kernels.words import LOWER_CASED, Words
from casecast.llm.shards import SHARD_BYTES, ShardKeys, Shards, GlobalCounts
from casecast.llm.tasks import join_aggregate, checkpoint_and_clean_shuffles
from casecast.operators.joins import materialise_lookup, never_broadcast

_DIGEST_DTYPE = np.dtype("S16")
_SETS_SCHEMA = "content long, n_shingles long, node binary, home long, tokens binary, signs array<long>"
_EDGES_SCHEMA = "left binary, right binary, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose ``shingle_words``-word shingles reach a Jaccard ``threshold``.

    The other fields only affect performance. ``class_floors`` are the document frequencies from
    which shingles are indexed in pairs, triples and so on. ``cell_shingles`` is the approximate
    maximum number of shingles per cell.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    class_floors: tuple[int, ...] = (32, 1024)
    cell_shingles: int = 2**18
    shard_bytes: int = SHARD_BYTES


class JaccardJoin:
    """A document index for the Jaccard self-join.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size
    becomes a single shingle. A null or wordless text has no shingles and matches nothing. Identical
    rows count as duplicates; rows that only share an id do not.
    """

    def __init__(
        self, documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ):
        if not 0 < config.threshold <= 1:
            raise ValueError(
                f"a threshold lies above 0 and up to 1, not at {config.threshold}"
            )
        threshold = Fraction(config.threshold).limit_denominator(10**6)
        self._scheme = PrefixScheme(threshold, config.class_floors)
        self._cell_shingles = config.cell_shingles
        rows = documents.select(
            "doc_id", text_or_empty(), xxhash64("text").alias("content")
        )
        shards = Shards(rows, config.shard_bytes)
        counts = shards.totals(
            shards.send(partial(_count, config.shingle_words)), np.uint32
        )
        index_fn = partial(_index_shard, config.shingle_words, self._scheme)
        schema = f"doc_id {dict(rows.dtypes)['doc_id']}, {_SETS_SCHEMA}"
        self._rows = checkpoint_and_clean_shuffles(
            shards.apply(index_fn, schema, counts)
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id)."""
        return self._grouped(self._roots()).select(
            "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (smallest id with equal shingles)."""
        return self._grouped([]).select(
            "doc_id", "n_shingles", col("first.doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return all edges between ``members`` classes: ``left_id``, ``right_id``, ``similarity``.

        The number of edges is quadratic in the size of a near-duplicate cluster.
        """
        cells = self._cells(self._distinct_sets())
        edges = self._verified(cells, _find_candidate_pairs(cells), spanning=False)
        classes = (
            self._rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id"))
        )
        for side in ("left", "right"):
            edges = edges.join(classes.toDF(side, f"{side}_id"), side)
        return edges.selectExpr(
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
            "similarity",
        )

    def surplus(self) -> DataFrame:
        """Return ``doc_id`` and ``content`` (the text hash) of all but each component's first row.

        A first row that occurs more than once is also included, with ``is_first`` set.
        """
        grouped = self._grouped(self._roots()).filter("node IS NOT NULL")
        is_first = (col("own") == col("first")).alias("is_first")
        counts = grouped.groupBy("doc_id", "content", is_first).count()
        return counts.filter("count > 1 OR NOT is_first").drop("count")

    def _grouped(self, root_mappings: list[DataFrame]) -> DataFrame:
        """Annotate each row with the ``first`` row among the sets that map to the same root."""
        sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "content").alias(
            "own"
        )
        rows = self._rows.select("doc_id", "content", "n_shingles", "node", sort_key)
        labelled = _relabel_components(rows.filter("node IS NOT NULL"), *root_mappings)
        first_rows = labelled.groupBy("node").agg(F.min("own").alias("first"))
        singletons = rows.filter("node IS NULL").withColumn("first", col("own"))
        return join_aggregate(labelled, first_rows, "node").unionByName(singletons)

    def _distinct_sets(self) -> DataFrame:
        sets = self._rows.filter("node IS NOT NULL").drop("doc_id", "content")
        return sets.dropDuplicates(["node"])

    def _roots(self) -> list[DataFrame]:
        """Return two node-to-root mappings that, applied in order, give each set's component."""
        cells = self._cells(self._distinct_sets())
        partners = checkpoint_and_clean_shuffles(_find_partner_cells(cells))
        initial_roots = connected_components(
            self._verified(cells, partners).drop("similarity")
        )

        candidate_cells = cells.join(
            partners.select(col("left").alias("cell")), "cell", "semi"
        )
        sets = _relabel_components(
            candidate_cells.selectExpr("inline(sets)"), initial_roots
        )
        # Give each large component dedicated cells, which need not be compared with each other.
        sizes = initial_roots.groupBy(col("root").alias("node")).count()
        large = sizes.filter(col("count") >= math.isqrt(self._cell_shingles) // 4)
        bucket = when(isnull("count"), col("home")).otherwise(xxhash64("node"))
        cells = self._cells(
            sets.join(materialise_lookup(large), "node", "left").withColumn(
                "home", bucket
            )
        )
        remaining_edges = self._verified(cells, _find_candidate_pairs(cells)).drop(
            "similarity"
        )
        return [initial_roots, connected_components(remaining_edges)]

    def _cells(self, sets: DataFrame) -> DataFrame:
        """Group sets into cells by their ``home`` bucket key, splitting oversized buckets.

        Cells that contain only the same single node share a ``unit``.
        """
        weight = greatest("n_shingles", lit(math.isqrt(self._cell_shingles)))
        splits = sets.groupBy("home").agg(
            ceil(F.sum(weight) / self._cell_shingles).alias("parts")
        )
        with_splits = sets.join(
            materialise_lookup(splits.filter("parts > 1")), "home", "left"
        )
        salt = pmod(xxhash64("tokens", "node"), coalesce("parts", lit(1)))
        cells = with_splits.groupBy(xxhash64("home", salt).alias("place")).agg(
            collect_list(struct("node", "home", "n_shingles", "tokens", "signs")).alias(
                "sets"
            ),
            (F.min("node") != F.max("node")).alias("mixed"),
        )
        # Encode the cell's size in the high bits of its id, so the largest cell has the largest id.
        cell_expr = "shiftleft(least(size(sets), 1023L), 53) | shiftrightunsigned(place, 11) AS cell"
        unit_expr = "if(mixed, place, xxhash64(sets[0].node)) AS unit"
        return checkpoint_and_clean_shuffles(
            cells.selectExpr(cell_expr, unit_expr, "mixed", "sets")
        )

    def _verified(
        self, cells: DataFrame, pairs: DataFrame, spanning: bool = True
    ) -> DataFrame:
        """Return the verified edges within each cell and between paired cells.

        With ``spanning``, return only enough edges to preserve connectivity.
        """
        for side in ("left", "right"):
            cell_sets = cells.selectExpr(f"cell AS {side}", f"sets AS {side}_sets")
            pairs = pairs.join(never_broadcast(cell_sets), side)
        self_pairs = cells.filter("mixed").selectExpr(
            "sets AS left_sets", "NULL AS right_sets"
        )
        all_pairs = pairs.select("left_sets", "right_sets").unionByName(self_pairs)
        return all_pairs.mapInArrow(
            partial(_verify_candidates, self._scheme, spanning), _EDGES_SCHEMA
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Null ids sort last, and ties are broken by content. Texts without words are always kept.
    """
    duplicates = checkpoint_and_clean_shuffles(JaccardJoin(documents, config).surplus())
    keys = {"doc_id": col("doc_id"), "content": xxhash64("text")}
    row = struct("*")
    repeated = filter_by_lookup(documents, duplicates.filter("is_first"), keys, "semi")
    deduplicated = repeated.groupBy(*keys.values()).agg(
        min_by(row, to_json(row)).alias("row")
    )
    return filter_by_lookup(documents, duplicates, keys, "anti").union(
        deduplicated.select("row.*")
    )


def _relabel_components(rows: DataFrame, *root_mappings: DataFrame) -> DataFrame:
    for mapping in root_mappings:
        rows = rows.join(mapping, "node", "left").withColumn(
            "node", coalesce("root", "node")
        )
        rows = rows.drop("root")
    return rows


def _build_postings(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "cell", "unit", "explode(array_distinct(flatten(sets.signs))) AS sign"
    )


def _find_partner_cells(cells: DataFrame) -> DataFrame:
    """Choose a partner for each cell that shares a signature.

    The partner is the other cell that is largest for most of its signatures, or null if none is.
    """
    postings = _build_postings(cells)
    largest = postings.groupBy("sign").agg(
        F.max("cell").alias("head"), count("*").alias("cells")
    )
    shared_postings = join_aggregate(postings, largest.filter("cells > 1"), "sign")
    pair_counts = shared_postings.groupBy("cell", "head").count()
    partner = expr("max_by(head, count) FILTER (WHERE head != cell) AS right")
    return pair_counts.groupBy(col("cell").alias("left")).agg(partner)


def _find_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Return the pairs of cells from different units that share a signature.

    Each signature's largest unit appears on only one side of the join, so its cells are never
    paired with each other.
    """
    postings = _build_postings(cells)
    by_signature = postings.groupBy("sign", "unit").count().groupBy("sign")
    stats = by_signature.agg(
        max_by("unit", "count").alias("largest"), count("*").alias("units")
    )
    postings = checkpoint_and_clean_shuffles(
        join_aggregate(postings, stats.filter("units > 1"), "sign")
    )
    smaller = postings.filter("unit != largest").selectExpr(
        "sign", "cell AS other", "unit AS own"
    )
    pairs = postings.join(smaller, "sign").filter("unit != own")
    return pairs.selectExpr(
        "least(cell, other) AS left", "greatest(cell, other) AS right"
    ).distinct()


def _shingle_sets(
    size: int, shard: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard's distinct shingles and a ragged array of shingle ids per document."""
    words = Words(shard["text"], LOWER_CASED)
    is_start = words.room >= size
    is_start[words.edges[:-1][words.counts > 0]] = True
    shingles, shingle_ids = np.unique(words.grams(size)[is_start], return_inverse=True)
    entries, _ = arrays.unique_counts(words.owners[is_start] << 32 | shingle_ids)
    offsets = np.searchsorted(entries, np.arange(len(shard) + 1) << 32)
    return shingles, entries & 0xFFFFFFFF, offsets


def _count(size: int, shard: pa.Table) -> ShardKeys:
    shingles, shingle_ids, _ = _shingle_sets(size, shard)
    return ShardKeys(
        shingles, shingles.astype(np.uint32), np.bincount(shingle_ids).astype(np.uint32)
    )


def _index_shard(
    size: int, scheme: PrefixScheme, shard: pa.Table, totals: GlobalCounts
) -> dict:
    """Build one row per document, with a digest, shingles and signatures if it could match.

    The ``home`` bucket key is the document's smallest shingle of typical frequency, which near
    duplicates tend to share regardless of boilerplate or edits.
    """
    shingles, shingle_ids, offsets = _shingle_sets(size, shard)
    sizes = np.diff(offsets)
    n_shared = arrays.reduce_rows(
        np.add, (totals.counts > 1)[shingle_ids].astype(np.int64), offsets
    )
    columns = {
        name: [None] * len(shard) for name in ("node", "home", "tokens", "signs")
    }
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared >= scheme.least_overlap(sizes))
    ).tolist():
        ids = shingle_ids[offsets[row] : offsets[row + 1]]
        columns["node"][row] = hashlib.blake2b(
            shingles[ids], digest_size=_DIGEST_DTYPE.itemsize
        ).digest()
        ids = ids[np.argsort(totals.counts[ids], kind="stable")[-n_shared[row] :]]
        tokens = shingles[ids]
        frequencies = totals.counts[ids]
        median = int(frequencies[len(ids) // 2])
        typical_tokens = tokens[
            slice(*np.searchsorted(frequencies, [median / 2, median * 2]))
        ]
        columns["home"][row] = typical_tokens.view(np.int64).min()
        columns["tokens"][row] = tokens.tobytes()
        columns["signs"][row] = scheme.signatures(
            int(sizes[row]), tokens, frequencies
        ).view("i8")
    return {
        "doc_id": shard["doc_id"],
        "content": shard["content"],
        "n_shingles": sizes,
        **columns,
    }


class _Cell:
    def __init__(self, sets: pa.StructArray):
        self.nodes, _ = arrays.unpack_binary(sets.field("node"), _DIGEST_DTYPE)
        self.sizes = sets.field("n_shingles").to_numpy()
        self.tokens = arrays.unpack_binary(sets.field("tokens"), np.uint64)
        signatures = sets.field("signs")
        offsets = arrays.lengths_to_offsets(signatures.value_lengths().to_numpy())
        self.signatures = signatures.flatten().to_numpy().view(np.uint64), offsets


def _find_similar_pairs(
    scheme: PrefixScheme, spanning: bool, left: _Cell, right: _Cell
) -> tuple:
    candidates = intersection_sizes(left.signatures, right.signatures) > 0
    src, dst = np.nonzero(np.triu(candidates, 1) if right is left else candidates)
    overlaps = intersection_sizes(left.tokens, right.tokens)[src, dst]
    union_sizes = left.sizes[src] + right.sizes[dst] - overlaps
    is_similar = overlaps >= scheme.least_overlap(union_sizes)
    nodes, node_ids = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    src = node_ids[src[is_similar]]
    dst = node_ids[len(left.nodes) + dst[is_similar]]
    if not spanning:
        return nodes[src], nodes[dst], (overlaps / union_sizes)[is_similar]
    src, dst = spanning_stars(src, dst)
    return nodes[src], nodes[dst], np.full(len(src), np.nan)


def _verify_candidates(
    scheme: PrefixScheme, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, n_buffered = [], 0
        for row_number, (left, right) in enumerate(zip(*batch.columns), 1):
            left_cell = _Cell(left.values)
            right_cell = _Cell(right.values) if right.is_valid else left_cell
            buffer.append(_find_similar_pairs(scheme, spanning, left_cell, right_cell))
            n_buffered += len(buffer[-1][0])
            if row_number == len(batch) or n_buffered > 2**16:
                *endpoints, similarity = map(np.concatenate, zip(*buffer))
                endpoints = [
                    arrays.pack_binary(nodes, np.arange(len(nodes) + 1))
                    for nodes in endpoints
                ]
                yield pa.record_batch(
                    [*endpoints, similarity], ["left", "right", "similarity"]
                )
                buffer, n_buffered = [], 0
