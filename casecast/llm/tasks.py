"""Helpers for running NumPy routines over DataFrame partitions in chunks of a few megabytes."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from casecast.functions.hashing import bernoulli_mask
from casecast.llm.kernels.arrays import run_offsets, unpack_binary
from casecast.operators.layout import partition_count
from casecast.storage.workspace import checkpoint

CHUNK_BYTES = 2**21
_SUMMED_BYTES_PER_TASK = 2**26
_MAX_FAN_IN = 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of whole texts as an Arrow UDF, evaluating each row once."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in _chunk_bounds(texts):
                yield func(texts[start:end]).cast(arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't duplicate it in every filter on its result.
    return process_chunks.asNondeterministic()(text.cast("string"))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Transform each chunk with ``func``, which returns a dict of one array per output column."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(func(chunk), schema=arrow_schema)

    return df.mapInArrow(process_chunks, schema)


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``CHUNK_BYTES`` of ``text``.

    Batches without a ``text`` column pass through unchanged.
    """
    for batch in batches:
        if "text" not in batch.schema.names:
            yield batch
            continue
        for start, end in _chunk_bounds(batch["text"]):
            yield batch[start:end]


def _chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(run_offsets(np.cumsum(sizes) // CHUNK_BYTES).tolist())


def tree_sum(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors that ``func`` yields from the chunks of each partition.

    Tree aggregation bounds the number of vectors that any task or the driver receives.
    """

    def sum_to_batch(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"vector": [sum(vectors, np.zeros(size)).tobytes()]})

    def unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from unpack_binary(batch["vector"], np.float64)[0].reshape(
                len(batch), size
            )

    partial_sums = df.mapInArrow(
        lambda batches: sum_to_batch(func(iter_chunks(batches))), "vector binary"
    )
    fan_in = min(max(_SUMMED_BYTES_PER_TASK // (8 * max(size, 1)), 2), _MAX_FAN_IN)
    n_partitions = partition_count(df)
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            lambda batches: sum_to_batch(unpack_vectors(batches)), partial_sums.schema
        )
    return sum(
        (np.frombuffer(row.vector) for row in partial_sums.collect()), np.zeros(size)
    )


def bounded_sample(
    df: DataFrame, size: int, keys: Sequence[str], seed: int
) -> DataFrame:
    """Sample about ``size`` rows by hashing ``keys``, or return all if there are at most that many."""
    return df.where(
        bernoulli_mask(min(1, size / max(df.count(), 1)), keys, seed, "examples")
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its upstream shuffle files immediately.

    If left to the garbage collector, shuffle files from a job's phases would accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(cleanup_enabled_df)


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per ``key`` back onto a DataFrame whose keys may be skewed.

    The aggregate is checkpointed first. Otherwise Spark runs the final aggregation in the join
    stage, which prevents it from splitting skewed partitions.
    """
    return df.join(checkpoint_and_clean_shuffles(aggregate_df), key, how)
