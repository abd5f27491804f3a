"""Compute corpus-wide counts of words, shingles or windows and return them to each shard.

One row per occurrence would shuffle many times the corpus size, and frequent keys would cause
skew. Instead, documents are hash-partitioned into shards of bounded size. Each shard pre-aggregates
its keys and sends each distinct key, packed into blocks, to the bucket that owns its hash range.
The bucket sums the counts and returns the totals in the original key order. Each key is shuffled
once per shard regardless of its frequency, and nothing is broadcast or collected.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from casecast.llm.kernels.arrays import pack_binary, run_offsets, unpack_binary
from casecast.storage.workspace import checkpoint

SHARD_BYTES = 6 * 2**20
_MIN_SHARD_BYTES = 2**17
_BYTES_PER_ROW = 64
_SHARDS_PER_TASK = 16
_BLOCKS_SCHEMA = "shard int, bucket int, labels binary, counts binary, notes binary"
_REPLIES_SCHEMA = "shard int, bucket int, counts binary, notes binary"


class ShardKeys(NamedTuple):
    """The distinct keys of one shard, sorted ascending by their uniformly distributed ``hashes``.

    The upper 32 bits of a hash select the bucket, and ``labels`` identify keys within it. Narrower
    labels save bytes, and collisions can only overcount. ``notes`` is an optional per-key payload
    that is returned unchanged.
    """

    hashes: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    notes: np.ndarray | None = None


class GlobalCounts(NamedTuple):
    """Corpus-wide counts and 32-bit ``notes`` payloads for a shard's keys, in the order sent."""

    counts: np.ndarray
    notes: np.ndarray


class Shards:
    """Rows with ``doc_id`` and non-null ``text``, partitioned into shards of about ``shard_bytes``.

    Functions receive a shard as an Arrow table sorted by text, so positions are stable across
    passes and task retries. Shards and buckets are assigned to tasks round-robin, because
    hash-partitioning so few keys would give some tasks several times the work of others.
    """

    def __init__(self, df: DataFrame, shard_bytes: int = SHARD_BYTES):
        row_hash = xxhash64("doc_id", "text")
        row_bytes = octet_length("text") + lit(_BYTES_PER_ROW).cast("long")
        bytes_by_hash = df.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_duplicate_bytes = bytes_by_hash.agg(
            F.sum("all"), F.max(col("all") - col("one"))
        ).first()
        if (max_duplicate_bytes or 0) > shard_bytes:
            # Duplicate rows would overflow their shard. Splitting them needs a checkpointed row ID.
            df = checkpoint(df.withColumn("serial", monotonically_increasing_id()))
            row_hash = xxhash64("serial")
        n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(
            n_tasks, math.ceil((total_bytes or 1) / min(shard_bytes, _MIN_SHARD_BYTES))
        )
        self._count = max(n_tasks, math.ceil((total_bytes or 1) / shard_bytes))
        self._tasks = max(n_tasks, self._count // _SHARDS_PER_TASK)
        sharded_df = df.withColumn(
            "shard", pmod(row_hash, lit(self._count)).cast("int")
        )
        self._rows = sharded_df.drop("serial").repartitionById(self._tasks, "shard")

    def apply(
        self, func: Callable[..., dict], schema: str, totals: DataFrame | None = None
    ) -> DataFrame:
        """Map each shard to a dict of columns with ``func(shard)`` or ``func(shard, its totals)``."""
        arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

        def apply_without_totals(shard: pa.Table) -> pa.Table:
            return pa.table(func(shard.sort_by("text")), schema=arrow_schema)

        def apply_with_totals(shard: pa.Table, replies: pa.Table) -> pa.Table:
            replies = replies.sort_by("bucket")
            counts, _ = unpack_binary(replies["counts"], np.uint8)
            payloads, _ = unpack_binary(replies["notes"], np.uint32)
            global_counts = GlobalCounts(counts.view(count_type), payloads)
            return pa.table(
                func(shard.sort_by("text"), global_counts), schema=arrow_schema
            )

        if totals is None:
            return self._rows.groupBy("shard").applyInArrow(
                apply_without_totals, schema
            )
        count_type = totals.schema["counts"].metadata["type"]
        replies = totals.repartitionById(self._tasks, "shard").groupBy("shard")
        # Assign new column IDs to avoid an ambiguous self-join: the replies derive from these rows.
        df = self._rows.toDF(*self._rows.columns)
        return (
            df.groupBy("shard").cogroup(replies).applyInArrow(apply_with_totals, schema)
        )

    def send(
        self, extract_keys: Callable[..., ShardKeys], totals: DataFrame | None = None
    ) -> DataFrame:
        """Pack the keys from ``extract_keys``, called as in ``apply``, into per-bucket blocks."""
        n_buckets = self._count

        def build_blocks(shard: pa.Table, *global_counts: GlobalCounts) -> dict:
            keys = extract_keys(shard, *global_counts)
            bucket_ids = ((keys.hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
                np.int32
            )
            offsets = run_offsets(bucket_ids)
            payloads = (
                np.zeros((len(bucket_ids), 0)) if keys.notes is None else keys.notes
            )
            return {
                "shard": np.full(len(offsets) - 1, shard["shard"][0].as_py(), np.int32),
                "bucket": bucket_ids[offsets[:-1]],
                "labels": pack_binary(keys.labels, offsets),
                "counts": pack_binary(keys.counts, offsets),
                "notes": pack_binary(payloads.astype(np.uint32), offsets),
            }

        return self.apply(build_blocks, _BLOCKS_SCHEMA, totals)

    def totals(self, blocks: DataFrame, count_type: type) -> DataFrame:
        """Return global totals for blocks of ``count_type`` counts, saturating at its maximum."""

        def build_replies(bucket: pa.Table) -> pa.Table:
            labels, sums, offsets = _sum_bucket_counts(bucket, count_type)
            sums = np.minimum(sums, np.iinfo(count_type).max).astype(count_type)
            counts = pack_binary(sums[labels.indices.to_numpy()], offsets)
            return bucket.select(["shard", "bucket", "notes"]).add_column(
                2, "counts", counts
            )

        replies = self._buckets(blocks).applyInArrow(build_replies, _REPLIES_SCHEMA)
        return replies.withMetadata("counts", {"type": np.dtype(count_type).name})

    def table(self, blocks: DataFrame) -> DataFrame:
        """Aggregate blocks of 64-bit labels and counts to one ``label``, ``total`` row per key."""

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            labels, sums, _ = _sum_bucket_counts(bucket, np.int64)
            return pa.table(
                {"label": labels.dictionary, "total": sums.astype(np.int64)}
            )

        return self._buckets(blocks).applyInArrow(
            aggregate_bucket, "label long, total long"
        )

    def _buckets(self, blocks: DataFrame):
        return blocks.repartitionById(self._tasks, "bucket").groupBy("bucket")


def _sum_bucket_counts(
    bucket: pa.Table, count_type: type
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return a bucket's dictionary-encoded labels, the sum per label and the block offsets."""
    counts, offsets = unpack_binary(bucket["counts"], count_type)
    label_bytes, _ = unpack_binary(bucket["labels"], np.uint8)
    width = len(label_bytes) // len(counts)
    label_type = {4: pa.int32(), 8: pa.int64()}.get(width, pa.binary(width))
    labels = pa.Array.from_buffers(
        label_type, len(counts), [None, pa.py_buffer(label_bytes)]
    )
    labels = labels.dictionary_encode()
    return labels, np.bincount(labels.indices.to_numpy(), counts), offsets
