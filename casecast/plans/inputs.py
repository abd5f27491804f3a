"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from casecast.ml.runs import RunStore
from casecast.operators.features import (
    PreparedFeatures,
    has_labels,
    build_numeric_reports,
    prepare_features,
)
from casecast.operators.joins import materialise_lookup
from casecast.operators.layout import ensure_min_partitions
from casecast.operators.panel import MAX_PAD, build_daily_panel
from casecast.operators.reports import ROW_KEY
from casecast.operators.sampling import split_stable
from casecast.schema import FEATURES, TARGET
from casecast.sources.tables import read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical daily case reports."""
    return read_table(spark, data_dir, "case_reports")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental report updates, which may contain duplicate deliveries."""
    return read_table(spark, data_dir, "report_updates")


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format mask survey."""
    return read_table(spark, data_dir, "mask_survey")


def read_runs(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Read runs from the run store at ``store_path`` if given, otherwise from ``model_runs``."""
    if store_path is not None:
        return RunStore(spark, store_path).runs()
    return read_table(spark, data_dir, "model_runs")


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log of earlier runs, which may contain duplicates."""
    return read_table(spark, data_dir, "prediction_log")


def read_panel(spark: SparkSession, data_dir: str, mode: str = MAX_PAD) -> DataFrame:
    """Build the survey panel and materialise it as a lookup table for joining to reports."""
    return materialise_lookup(build_daily_panel(read_survey(spark, data_dir), mode))


def read_numeric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports in the unencoded schema saved models expect, partitioned to use all cores."""
    reports = ensure_min_partitions(read_reports(spark, data_dir), *ROW_KEY)
    return build_numeric_reports(reports, read_panel(spark, data_dir))


def read_prepared(
    spark: SparkSession, data_dir: str, mode: str = MAX_PAD
) -> PreparedFeatures:
    """Build label-encoded report features from the raw tables."""
    panel = build_daily_panel(read_survey(spark, data_dir), mode)
    return prepare_features(read_reports(spark, data_dir), panel)


def read_labelled(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Select ID, target, features and ``extra_cols`` from prepared reports with both labels."""
    labelled = read_prepared(spark, data_dir).rows.filter(has_labels())
    return labelled.select(*ROW_KEY, *extra_cols, TARGET, *FEATURES)


def read_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stable train/test split to the output of :func:`read_labelled`."""
    return split_stable(read_labelled(spark, data_dir), ROW_KEY)
