"""Jobs that incrementally update stored tables with corrections and new daily reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from casecast.concurrency import run_concurrently
from casecast.functions.columns import all_of
from casecast.operators.features import Labels, with_filled_mask
from casecast.operators.merging import upsert_with_previous
from casecast.operators.reports import (
    PRECEDENCE,
    latest_history_versions,
    filter_undated_reports,
    latest_update_versions,
)
from casecast.operators.reshape import with_materialized_column
from casecast.plans.inputs import read_panel, read_reports, read_updates
from casecast.schema import FEATURES, LOCATION_DAY, TARGET
from casecast.storage.keyed import KeyedTable
from casecast.storage.versioned import VersionedTable
from casecast.storage.workspace import cached_in_pieces, checkpoint, resolve_output_dir

_VALUE_COLUMNS = (TARGET, *FEATURES)


class ReportTable:
    """Stores the current report for each location and day, and quarantines undated rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._current = KeyedTable(spark, f"{path}/reports", LOCATION_DAY, PRECEDENCE)
        self._undated_history = VersionedTable(spark, f"{path}/undated_history")
        self._undated_updates = VersionedTable(spark, f"{path}/undated_updates")

    def create(self, history: DataFrame) -> None:
        """Load the historical reports. No-op if they are already loaded."""
        run_concurrently(
            history.sparkSession,
            lambda: self._current.create(latest_history_versions(history)),
            lambda: self._undated_history.write(
                filter_undated_reports(history), version=0
            ),
        )

    def revision(self) -> int:
        """Return the latest merge's revision, even if incomplete, or 0 before the first merge."""
        return max([self._current.revision(), *self._undated_updates.versions()])

    def merge(self, updates: DataFrame, revision: int | None = None) -> None:
        """Upsert the updates, which may arrive out of order or more than once.

        No-op if ``revision`` has already been merged.
        """
        if revision is None:
            revision = self.revision() + 1
        run_concurrently(
            updates.sparkSession,
            lambda: self._current.merge(latest_update_versions(updates), revision),
            lambda: self._undated_updates.write(
                filter_undated_reports(updates), revision
            ),
        )

    def compact(self) -> None:
        """Compact the merged updates into a single snapshot to minimise read cost."""
        self._current.compact()

    def read(self) -> DataFrame:
        """Return the current reports with their ``origin`` and ``source_id``."""
        return self._current.read().drop("issued_at")

    def undated_history(self) -> DataFrame:
        """Return the historical rows quarantined for a missing or invalid date."""
        return self._undated_history.read()

    def undated_updates(self) -> DataFrame:
        """Return the distinct updates quarantined for a missing or invalid date."""
        return self._undated_updates.read_all().distinct()


class TrainingTable:
    """Stores one training row per location and day.

    Each row retains its source report, so a refresh needs the updates but not the history.
    """

    def __init__(self, spark: SparkSession, path: str, panel: DataFrame):
        self._table = KeyedTable(spark, path, LOCATION_DAY, ["revision"])
        self._panel = panel

    def create(self, history: DataFrame) -> None:
        """Build the table from the historical reports. No-op if it already exists."""
        if not self._table.exists():
            with cached_in_pieces(latest_history_versions(history)) as reports:
                audit_cols = {"change_type": lit("inserted"), "revision": lit(0)}
                self._table.create(self._prepare(reports).withColumns(audit_cols))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert only the changed rows and return all rows with their ``change_type``.

        The result matches a full rebuild. A new country or day can shift the encoded labels of
        rows that received no update. When many rows change, the table is also compacted into a
        new snapshot, so reads don't have to join the changes with the old one.
        """
        revision = self._table.revision() + 1
        current_df = self._table.read()
        changes_df = checkpoint(latest_update_versions(updates))
        change_type = (
            when(isnull("previous"), "inserted")
            .when(_is_unchanged(_VALUE_COLUMNS), "unchanged")
            .otherwise("updated")
        )
        values_changed = col("change_type") != "unchanged"
        source_changed = ~_is_unchanged(PRECEDENCE)
        reports = upsert_with_previous(current_df, changes_df, LOCATION_DAY, PRECEDENCE)
        prepared_df = with_materialized_column(
            self._prepare(reports), "change_type", change_type
        )
        is_changed = values_changed | source_changed
        audit_cols = {"change_type": col("change_type"), "revision": lit(revision)}
        self._table.merge(
            prepared_df.filter(is_changed).withColumns(audit_cols).drop("previous")
        )
        if self._table.is_costly_to_read():
            latest_audit_cols = {
                name: when(is_changed, value).otherwise(col("previous")[name])
                for name, value in audit_cols.items()
            }
            self._table.compact(
                prepared_df.withColumns(latest_audit_cols).drop("previous")
            )
        current_change_type = when(col("revision") == revision, col("change_type"))
        return self._table.read().select(
            *LOCATION_DAY,
            current_change_type.otherwise("unchanged").alias("change_type"),
            *_VALUE_COLUMNS,
        )

    def read(self) -> DataFrame:
        """Return the current training rows."""
        return self._table.read().select(*LOCATION_DAY, *_VALUE_COLUMNS)

    def _prepare(self, reports: DataFrame) -> DataFrame:
        return Labels.fit(reports).encode(with_filled_mask(reports, self._panel))


def _is_unchanged(columns: Sequence[str]) -> Column:
    return all_of(col(name).eqNullSafe(col("previous")[name]) for name in columns)


def upsert_report_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming updates into a stored table with one report per location and day."""
    table = ReportTable(spark, resolve_output_dir(spark, output, "current-reports"))
    table.create(read_reports(spark, data_dir))
    table.merge(read_updates(spark, data_dir))
    return table.read()


def refresh_prepared_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the updates to the stored training table and return each row with its change type."""
    output_dir = resolve_output_dir(spark, output, "training-table")
    table = TrainingTable(spark, output_dir, read_panel(spark, data_dir))
    table.create(read_reports(spark, data_dir))
    return table.refresh(read_updates(spark, data_dir))
