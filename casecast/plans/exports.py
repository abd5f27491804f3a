"""Jobs that ingest raw text exports.

Functions that take ``Exports`` read directories or URIs. Those that take a ``data_dir`` apply the
same logic to exports stored in the ``report_files`` and ``survey_files`` tables, one row per file.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, octet_length

from casecast.concurrency import run_concurrently
from casecast.functions.errors import ErrorMetrics
from casecast.functions.hashing import bernoulli_mask
from casecast.ml.learner import Schedule
from casecast.ml.stored import LABEL_INPUTS
from casecast.ml.training import Design, Examples, fit
from casecast.operators.features import Labels, has_labels, with_filled_mask
from casecast.operators.joins import broadcast_if_small
from casecast.operators.panel import panel_from_readings
from casecast.operators.reports import actual, with_report_day
from casecast.operators.sampling import filter_test_rows, split_exact, filter_train_rows
from casecast.schema import FEATURES, LOCATION_DAY, REPORT_FIELDS, SUBDIVISIONS, TARGET
from casecast.sources import report_exports, survey_exports
from casecast.sources.inference import infer_columns
from casecast.sources.lines import LINE_KEY, Exports, filter_data_lines, read_lines
from casecast.sources.report_exports import LoadedReports
from casecast.sources.tables import create_literal_df, read_table
from casecast.storage.versioned import VersionedTable
from casecast.storage.workspace import cached, resolve_output_dir

log = logging.getLogger(__name__)

SAMPLE_BYTES = 10_000_000


@dataclass(frozen=True)
class PreparedExports:
    """The stored training table, keyed by file and line, with per-stage counts."""

    rows: DataFrame
    survey_days: int
    panel_rows: int
    prepared_rows: int
    rejected_lines: int


def read_survey_exports(spark: SparkSession, survey: Exports, output: str) -> DataFrame:
    """Parse survey exports into typed readings, quarantining rejected lines under ``output``."""
    lines = read_lines(spark, survey)
    _quarantine_survey_lines(lines, output)
    return survey_exports.parse_readings(lines).filter(isnotnull("country"))


def write_survey_panel(
    spark: SparkSession, survey: Exports, output: str
) -> tuple[DataFrame, int]:
    """Write the forward-filled survey panel and return it with its number of observed days."""
    with cached(read_lines(spark, survey)) as lines:
        readings = survey_exports.parse_readings(lines)
        countries = survey_exports.extract_header_countries(lines)
        (panel, observed_days), _ = run_concurrently(
            spark,
            lambda: panel_from_readings(readings, countries),
            lambda: _quarantine_survey_lines(lines, output),
        )
        return VersionedTable(spark, f"{output}/panel").write(panel), observed_days


def write_reports(spark: SparkSession, reports: Exports, output: str) -> LoadedReports:
    """Write report exports to a typed table, quarantining rejected lines."""
    table = VersionedTable(spark, f"{output}/report_lines")
    return report_exports.load_reports(read_lines(spark, reports), table)


def prepare_exports(
    spark: SparkSession, reports: Exports, survey: Exports, output: str
) -> PreparedExports:
    """Build and write a label-encoded training table from report and survey exports.

    Survey preparation and report loading run concurrently. Each logs only its own duration.
    """

    @_timed("survey preparation")
    def prepare_survey() -> tuple[DataFrame, int]:
        return write_survey_panel(spark, survey, output)

    def load_reports() -> tuple[LoadedReports, Labels, float]:
        start = time.perf_counter()
        loaded = write_reports(spark, reports, output)
        return (
            loaded,
            Labels.fit(with_report_day(loaded.accepted)),
            time.perf_counter() - start,
        )

    survey_result, (loaded, labels, load_time) = run_concurrently(
        spark, prepare_survey, load_reports
    )
    panel, survey_days = survey_result
    with _timed("report preparation", load_time):
        reports_df = with_report_day(loaded.accepted)
        encoded = labels.encode(with_filled_mask(reports_df, broadcast_if_small(panel)))
        table = VersionedTable(spark, f"{output}/prepared")
        prepared_df = table.write(
            encoded.select(*LINE_KEY, *LOCATION_DAY, TARGET, *FEATURES)
        )
    dfs = (loaded.accepted, loaded.rejected, prepared_df, panel)
    accepted, rejected, written, panel_rows = run_concurrently(
        spark, *(df.count for df in dfs)
    )
    log.info(
        "report lines: %d accepted, %d rejected, %d written",
        accepted,
        rejected,
        written,
    )
    return PreparedExports(prepared_df, survey_days, panel_rows, written, rejected)


def score_exports(
    spark: SparkSession, reports: Exports, survey: Exports, output: str, seed: int = 0
) -> DataFrame:
    """Train on report and survey exports, write test predictions, and return counts and R2."""
    prepared = prepare_exports(spark, reports, survey, output)
    with _timed("learning"):
        split_df = split_exact(prepared.rows.filter(has_labels()), LINE_KEY, seed)
        examples = Examples(filter_train_rows(split_df), LINE_KEY, TARGET)
        model = fit(examples, Design(LABEL_INPUTS), Schedule(seed=seed))
        predictions = model.transform(filter_test_rows(split_df))
        table = VersionedTable(spark, f"{output}/predictions")
        written = table.write(
            predictions.select(*LINE_KEY, *LOCATION_DAY, actual(), "prediction")
        )
        n_test, r2 = written.agg(count("*"), ErrorMetrics().r2()).first()
    counts = {
        "survey_days": prepared.survey_days,
        "panel_rows": prepared.panel_rows,
        "prepared_rows": prepared.prepared_rows,
        "rejected_lines": prepared.rejected_lines,
        "n_train": examples.rows.count(),
        "n_test": n_test,
    }
    counts_schema = ", ".join(f"{name} bigint" for name in counts)
    return create_literal_df(
        spark, [(*counts.values(), r2)], f"{counts_schema}, r2 double"
    )


def load_survey_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one typed survey reading per line and country, quarantining malformed lines."""
    return read_survey_exports(
        spark,
        _read_survey_files(spark, data_dir),
        resolve_output_dir(spark, output, "survey-readings"),
    )


def survey_files_to_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the forward-filled daily panel, parsing each survey export with its own header."""
    output_dir = resolve_output_dir(spark, output, "survey-panel")
    panel, _ = write_survey_panel(
        spark, _read_survey_files(spark, data_dir), output_dir
    )
    return panel


def rejected_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed survey lines with their source position and rejection reason."""
    lines = read_lines(spark, _read_survey_files(spark, data_dir))
    return survey_exports.rejected_lines(lines).drop("file_name")


def load_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load report exports into a typed table, quarantining malformed lines with a reason."""
    output_dir = resolve_output_dir(spark, output, "typed-reports")
    return write_reports(
        spark, _read_report_files(spark, data_dir), output_dir
    ).accepted.drop(*LINE_KEY)


def rejected_report_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed report lines with their source position and rejection reason."""
    rejected = report_exports.rejected_lines(
        read_lines(spark, _read_report_files(spark, data_dir))
    )
    quarantine = VersionedTable(
        spark, resolve_output_dir(spark, output, "report-quarantine")
    )
    return quarantine.write(rejected).drop("file_name")


def infer_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the report schema from all lines, keeping subdivision codes and names as strings."""
    records = report_exports.filter_complete_lines(
        read_lines(spark, _read_report_files(spark, data_dir))
    )
    return create_literal_df(
        spark,
        [
            (position, col.name, *astuple(col.counts), col.overridden, col.data_type)
            for position, col in enumerate(
                infer_columns(records, REPORT_FIELDS, SUBDIVISIONS), 1
            )
        ],
        """column_position int, column_name string, n_empty bigint, n_integer bigint,
        n_decimal bigint, n_text bigint, overridden boolean, column_type string""",
    )


def infer_schema_from_sample(
    spark: SparkSession, data_dir: str, sample_bytes: int = SAMPLE_BYTES, seed: int = 0
) -> DataFrame:
    """Infer the report schema from a sample and count type mismatches in the full data.

    Sampling across all files keeps an unusually clean first file from biasing the result.
    """
    lines = read_lines(spark, _read_report_files(spark, data_dir))
    total_bytes = (
        filter_data_lines(lines).agg(F.sum(octet_length("line_text"))).first()[0] or 1
    )
    in_sample = bernoulli_mask(
        min(1.0, sample_bytes / total_bytes), LINE_KEY, seed, "inference"
    )
    records = report_exports.filter_complete_lines(lines)
    columns = infer_columns(records, REPORT_FIELDS, SUBDIVISIONS, in_sample)
    return create_literal_df(
        spark,
        [
            (position, col.name, col.data_type, col.counts.total, col.misfits)
            for position, col in enumerate(columns, start=1)
        ],
        """column_position int, column_name string, column_type string,
        n_lines bigint, n_misfits bigint""",
    )


def files_to_prepared_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the training table from raw report and survey exports."""
    reports = _read_report_files(spark, data_dir)
    survey = _read_survey_files(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "prepared-exports")
    return prepare_exports(spark, reports, survey, output_dir).rows.drop(*LINE_KEY)


def run_end_to_end_pipeline(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Ingest raw exports, build the panel, encode features and train; return counts and R2."""
    reports = _read_report_files(spark, data_dir)
    survey = _read_survey_files(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "scored-exports")
    return score_exports(spark, reports, survey, output_dir, seed)


def _quarantine_survey_lines(lines: DataFrame, output: str) -> None:
    quarantine = VersionedTable(lines.sparkSession, f"{output}/rejected_survey_lines")
    quarantine.write(survey_exports.rejected_lines(lines))


def _read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def _read_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_files")


@contextmanager
def _timed(stage: str, earlier_seconds: float = 0.0) -> Iterator[None]:
    start = time.perf_counter() - earlier_seconds
    yield
    log.info("%s took %.1f s", stage, time.perf_counter() - start)
