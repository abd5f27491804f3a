"""A stored table with one current row per key, maintained through upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casecast.functions.columns import column
from casecast.operators.joins import fits_broadcast
from casecast.operators.merging import latest_per_key, upsert
from casecast.storage.versioned import VersionedTable
from casecast.storage.workspace import checkpoint


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``precedence`` for each key.

    Corrections span the whole history, so copy-on-write would rewrite the entire table. Instead,
    a merge writes only its own change set, and change sets are compacted into a new snapshot
    every ``compact_after`` merges. Merges are idempotent and order-independent.
    Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str],
        compact_after: int = 16,
    ):
        self._snapshots = VersionedTable(spark, f"{path}/snapshots")
        self._changes = VersionedTable(spark, f"{path}/changes")
        self._keys = keys
        self._precedence = precedence
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._snapshots.versions())

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table exists. Expects one row per key."""
        if not self.exists():
            self._snapshots.write(df)

    def revision(self) -> int:
        """Return the revision of the latest merge, or 0 if there is none."""
        return max([0, *self._snapshots.versions(), *self._changes.versions()])

    def merge(self, changes_df: DataFrame, revision: int | None = None) -> None:
        """Upsert the changes, replacing rows of lower precedence. Expects one change per key.

        The write is skipped if ``revision`` has already been merged.
        """
        if revision is None:
            revision = self.revision() + 1
        self._changes.write(changes_df, revision)
        if revision - self._snapshot_revision() >= self._compact_after:
            self.compact()

    def compact(self, current_df: DataFrame | None = None) -> None:
        """Write the current rows as a new snapshot. Pass ``current_df`` to skip the upsert join."""
        self._snapshots.write(
            self.read() if current_df is None else current_df, self.revision()
        )

    def is_costly_to_read(self) -> bool:
        """Return whether too many keys have changed since the snapshot to broadcast them."""
        snapshot_revision = self._snapshot_revision()
        if self.revision() == snapshot_revision:
            return False
        changes_df = self._changes.read_all(after=snapshot_revision)
        return not fits_broadcast(changes_df.select(*map(column, self._keys)))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_revision = self._snapshot_revision()
        snapshot_df = self._snapshots.read(snapshot_revision)
        n_pending = self.revision() - snapshot_revision
        if not n_pending:
            return snapshot_df
        changes_df = self._changes.read_all(after=snapshot_revision)
        if n_pending > 1:
            changes_df = checkpoint(
                latest_per_key(changes_df, self._keys, self._precedence)
            )
        return upsert(snapshot_df, changes_df, self._keys, self._precedence)

    def _snapshot_revision(self) -> int:
        return max(self._snapshots.versions(), default=0)
