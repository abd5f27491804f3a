"""The cluster's shared directory, and helpers to checkpoint and cache intermediate results."""

import atexit
import math
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from casecast.functions.columns import column

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Numeric data is about ten times larger in the cache than in Parquet, so Spark's default 128 MB
# split would become a cache block of over a gigabyte.
CACHED_SPLIT_BYTES = 8 * 2**20

# The typical row count of a split of that size; numeric rows then produce an 80 MB cache block.
CACHED_PIECE_ROWS = 800_000

_SHARED_DIR_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    A cluster has to name that folder. Only a session on a single machine falls back on a
    temporary one, which goes away with the process.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            checkpoint_dir = configured_dir or _create_temp_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="casecast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, otherwise a unique path for the job in the shared directory."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to Parquet in the shared directory and read them back.

    Smaller and faster than :func:`checkpoint` for large inputs. Spark never deletes the files.
    """
    output_dir = resolve_output_dir(rows.sparkSession, None, name)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the rows for reuse within the context; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


@contextmanager
def cached_in_pieces(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Like :func:`cached`, but with bounded partition sizes. Use the yielded DataFrame.

    The cache is populated eagerly from small splits of the source files. Parquet cannot be split
    within a row group, so a split may still have too many rows. In that case, if ``keys`` that
    identify a row are given, the rows are first shuffled into smaller partitions.
    """
    with ExitStack() as stack:
        with _limit_split_size(rows.sparkSession):
            cached_df = stack.enter_context(
                cached(_limit_partition_size(rows, keys) if keys else rows)
            )
            cached_df.count()
        yield cached_df


def _limit_partition_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition if needed to limit partitions to about ``CACHED_PIECE_ROWS`` rows."""
    row_counts = [
        n_rows
        for _, n_rows in rows.select().groupBy(spark_partition_id()).count().collect()
    ]
    if max(row_counts, default=0) <= CACHED_PIECE_ROWS:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(sum(row_counts) / (n_cores * CACHED_PIECE_ROWS))
    return rows.repartition(n_cores * partitions_per_core, *map(column, keys))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per scan task for splittable files."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's scan split size at ``CACHED_SPLIT_BYTES``."""
    if get_max_partition_bytes(spark) <= CACHED_SPLIT_BYTES:
        yield
        return
    previous_value = spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, CACHED_SPLIT_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, previous_value)
