"""Base class for stream processors: output directory, query startup and table replay."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casecast.storage.versioned import VersionedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query reads its state store provider from the session at startup, so start one at a time.
_QUERY_START_LOCK = threading.Lock()

_MIN_FILE_ROWS = 20_000
_MAX_FILES_PER_BATCH = 10_000


class StreamProcessor(ABC):
    """Writes a stream to tables under ``folder``, which also holds its checkpoint.

    Restarting with the same directory resumes after the last committed batch. An interrupted
    batch is retried without losing or duplicating rows.
    """

    # Whether the state holds every key ever seen. Unbounded state belongs on disk, not on the heap.
    remembers_keys = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming transformation and its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, running indefinitely by default; ``trigger`` is passed to the writer."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _QUERY_START_LOCK, _use_rocksdb_state_store(
            stream_df.sparkSession, self.remembers_keys
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored output."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def replay(
        self,
        path: str,
        columns: Sequence[str] = ("*",),
        n_batches: int = 3,
        max_files: int = 8,
    ) -> DataFrame:
        """Backfill from the Parquet table at ``path`` by streaming its files in several batches.

        A table with enough files is read in place. Otherwise it is first staged as smaller files,
        only once, so that an interrupted replay resumes like any other stream. Each staged batch
        has at most ``max_files`` files, regardless of cluster size.
        """
        source_df = self.spark.read.parquet(path)
        staging_table = self.table("deliveries")
        if staging_table.versions() or len(source_df.inputFiles()) < n_batches:
            rows_per_file = _rows_per_file(
                math.ceil(source_df.count() / n_batches), max_files
            )
            source_df = staging_table.write(
                source_df.select(*columns), 0, maxRecordsPerFile=rows_per_file
            )
            path = staging_table.versions()[0]
        files_per_batch = min(
            math.ceil(len(source_df.inputFiles()) / n_batches), _MAX_FILES_PER_BATCH
        )
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self.catch_up(reader.schema(source_df.schema).parquet(path))

    def table(self, name: str) -> VersionedTable:
        """Return the named table in this processor's directory."""
        return VersionedTable(self.spark, f"{self.folder}/{name}")


def _rows_per_file(rows_per_batch: int, max_files: int) -> int:
    """Return rows per file for an even split, using fewer than ``max_files`` if they'd be tiny."""
    return math.ceil(
        rows_per_batch / max(1, min(max_files, rows_per_batch // _MIN_FILE_ROWS))
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession, wanted: bool) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a provider is already configured."""
    if not wanted or spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
