"""Versioned Parquet tables, replaced or appended to without deleting or overwriting files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A directory of numbered versions, each a plain Parquet table in ``v<number>-<attempt>``.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so readers never see partial
    writes. Read the latest version for overwrite semantics, or all versions for append semantics.
    Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self) -> dict[int, str]:
        """Map committed version numbers to their directories, in ascending order."""
        markers = self._matching("v[0-9]*-*/_SUCCESS")
        dir_names = sorted(marker.getPath().getParent().getName() for marker in markers)
        return {
            int(name[1:].split("-")[0]): f"{self.path}/{name}" for name in dir_names
        }

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> DataFrame:
        """Write ``df`` as the next version and return a DataFrame over the stored files.

        The write is skipped if an explicit ``version`` is already committed, which makes retried
        steps and replayed batches idempotent.
        """
        if version is None:
            version = self._latest_version() + 1
        if markers := self._matching(f"v{version:010d}-*/_SUCCESS"):
            version_dir = f"{self.path}/{markers[-1].getPath().getParent().getName()}"
        else:
            version_dir = f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:8]}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.options(**options).parquet(
                version_dir, partitionBy=list(partition_by) or None
            )
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest."""
        versions = self._existing_versions()
        return self.spark.read.parquet(
            versions[max(versions) if version is None else version]
        )

    def read_all(self, after: int = -1) -> DataFrame:
        """Read all versions, or those newer than ``after``, without partition columns."""
        version_dirs = [
            path
            for version, path in self._existing_versions().items()
            if version > after
        ]
        return self.spark.read.parquet(*version_dirs, recursiveFileLookup=True)

    def _latest_version(self) -> int:
        """Return the latest committed version, or -1 if none. Older markers are not checked."""
        for dir_status in reversed(self._matching("v[0-9]*-*")):
            name = dir_status.getPath().getName()
            if self._matching(f"{name}/_SUCCESS"):
                return int(name[1:].split("-")[0])
        return -1

    def _matching(self, pattern: str) -> Sequence:
        """Return the ``FileStatus`` of each glob match under the table path, sorted by name."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        filesystem = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return filesystem.globStatus(root.suffix(f"/{pattern}")) or []

    def _existing_versions(self) -> dict[int, str]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete version of a table in {self.path}")
        return versions
