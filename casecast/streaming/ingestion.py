"""Streaming ingestion of survey readings, report exports and report updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from casecast.operators.features import with_filled_mask
from casecast.operators.panel import MODES, build_combined_panel, aggregate_survey_daily
from casecast.operators.reports import with_report_day
from casecast.plans.inputs import read_panel, read_reports
from casecast.plans.updates import ReportTable
from casecast.schema import MASK, NUMERIC_COLUMNS, TARGET
from casecast.sources.lines import file_identity_columns, read_lines, read_listed_lines
from casecast.sources.report_exports import LoadedReports, load_reports
from casecast.sources.tables import create_literal_df, table_path
from casecast.storage.workspace import resolve_output_dir
from casecast.streaming.base import StreamProcessor

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class PanelStream(StreamProcessor):
    """Keeps both survey panels up to date.

    The state holds one row per day, so late readings are never dropped. Each batch recomputes
    the padding from that state, which also corrects days filled from a day that has changed.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_panel(daily_df: DataFrame, _: int) -> None:
            self.table("panel").write(build_combined_panel(daily_df).drop("is_padded"))

        return (
            aggregate_survey_daily(stream_df, MODES)
            .writeStream.outputMode("complete")
            .foreachBatch(write_panel)
        )

    def read(self) -> DataFrame:
        return self.table("panel").read()


def read_export_stream(
    spark: SparkSession, uri: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ids, names and paths of files that arrive under a directory.

    File contents aren't read here, so a file of any size can later be split across many tasks.
    Spark skips zero-byte files, so they get no ledger entry.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    files_df = reader.load(str(uri), "binaryFile", _BINARY_FILE_SCHEMA)
    return files_df.select(*file_identity_columns("_metadata.file_path"), "path")


class ExportStream(StreamProcessor):
    """Loads a stream of report exports, one row per file, and records each file in a ledger.

    Each row has either ``file_text`` or a ``path``, as returned by :func:`read_export_stream`.
    Batch k writes version k of ``report_lines`` (typed reports and quarantine) and of ``ledger``.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def read(self) -> DataFrame:
        return self.table("ledger").read_all()

    def loaded(self) -> LoadedReports:
        """Return the typed reports and quarantined lines from all batches so far."""
        return LoadedReports.of(self.table("report_lines").read_all())

    def _lines(self, files_df: DataFrame) -> DataFrame:
        if "file_text" in files_df.columns:
            return read_lines(self.spark, files_df)
        if paths := [row.path for row in files_df.select("path").collect()]:
            return read_listed_lines(self.spark, paths)
        return read_lines(self.spark, files_df.withColumn("file_text", lit("")))

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        reports = load_reports(
            self._lines(files_df), self.table("report_lines"), batch_id
        )
        accepted_stats_df = (
            with_report_day(reports.accepted)
            .groupBy("file_id")
            .agg(
                count("*").alias("n_accepted"),
                F.min("report_day").alias("first_day"),
                F.max("report_day").alias("last_day"),
                F.sum(TARGET).alias("new_cases"),
            )
        )
        rejected_stats_df = reports.rejected.groupBy("file_id").agg(
            count("*").alias("n_rejected")
        )
        metric_columns = [
            "n_accepted",
            "n_rejected",
            "first_day",
            "last_day",
            "new_cases",
        ]
        ledger_df = (
            files_df.join(accepted_stats_df, "file_id", "left")
            .join(rejected_stats_df, "file_id", "left")
            .select("file_id", "file_name", *metric_columns)
            .fillna(0)
        )
        self.table("ledger").write(ledger_df, batch_id)


class EnrichmentStream(StreamProcessor):
    """Appends report updates, deduplicated, null-filled and enriched from a static survey panel.

    There is no watermark, so duplicates are dropped however late they arrive.
    """

    remembers_keys = True

    def __init__(self, spark: SparkSession, folder: str, panel: DataFrame):
        super().__init__(spark, folder)
        self._panel = panel

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        columns = [
            "update_id",
            "location_key",
            "country_name",
            "report_day",
            *NUMERIC_COLUMNS,
        ]
        updates_df = (
            with_report_day(stream_df).select(*columns).dropDuplicates(["update_id"])
        )
        enriched_df = with_filled_mask(updates_df, self._panel).select(*columns, MASK)
        return enriched_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/enriched"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/enriched")


class UpsertStream(StreamProcessor):
    """Upserts a stream of report updates into the stored history.

    The query is stateless because version precedence doesn't depend on arrival order. Each batch
    maps to its own table revision, so no other writer may merge once the stream has started.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.reports = ReportTable(spark, folder)
        self._history = history

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.reports.create(self._history)
        next_revision_df = create_literal_df(
            self.spark, [(self.reports.revision() + 1,)], "revision bigint"
        )
        first_revision = (
            self.table("first_revision")
            .write(next_revision_df, version=0)
            .first()
            .revision
        )
        return stream_df.writeStream.foreachBatch(
            lambda updates_df, batch_id: self.reports.merge(
                updates_df, first_revision + batch_id
            )
        )

    def read(self) -> DataFrame:
        return self.reports.read()


def stream_survey_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update both daily panels as readings arrive; late readings correct the padded days."""
    processor = PanelStream(spark, resolve_output_dir(spark, output, "panel-stream"))
    return processor.replay(table_path(data_dir, "mask_survey"))


def stream_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each incoming report export exactly once and return the ledger of per-file metrics."""
    processor = ExportStream(spark, resolve_output_dir(spark, output, "export-stream"))
    return processor.replay(table_path(data_dir, "report_files"))


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming updates and enrich each with its survey value."""
    output_dir = resolve_output_dir(spark, output, "enrichment-stream")
    processor = EnrichmentStream(spark, output_dir, read_panel(spark, data_dir))
    return processor.replay(table_path(data_dir, "report_updates"))


def stream_upsert_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert updates into the stored reports, handling late, duplicate and out-of-order data."""
    output_dir = resolve_output_dir(spark, output, "upsert-stream")
    processor = UpsertStream(spark, output_dir, read_reports(spark, data_dir))
    return processor.replay(table_path(data_dir, "report_updates"))
