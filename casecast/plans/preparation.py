"""Jobs that build and inspect a numeric training table from historical reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from casecast.functions.numbers import nan_to_null
from casecast.operators.encoding import one_hot_vector
from casecast.operators.features import (
    POSITION_COLUMNS,
    fit_lookups,
    has_labels,
    build_numeric_reports,
    prepare_features,
    with_mask,
)
from casecast.operators.layout import multiply_partitions
from casecast.operators.panel import LAST, build_panel_with_counts, build_daily_panel
from casecast.operators.ranking import first_rows
from casecast.operators.reports import ROW_KEY, with_report_day
from casecast.operators.sampling import sample_exact
from casecast.plans.inputs import read_panel, read_prepared, read_reports, read_survey
from casecast.schema import FEATURES, MASK, NUMERIC_COLUMNS, TARGET
from casecast.sources.tables import create_literal_df
from casecast.storage.versioned import VersionedTable
from casecast.storage.workspace import resolve_output_dir

log = logging.getLogger(__name__)

PREPARED_COLUMNS = ("row_id", TARGET, *FEATURES)


def enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join mask-wearing values to reports by country and day; unmatched reports get null."""
    reports = with_report_day(read_reports(spark, data_dir))
    return with_mask(reports, read_panel(spark, data_dir)).select(
        "row_id",
        "location_key",
        "country_name",
        "report_day",
        nan_to_null(TARGET).alias(TARGET),
        MASK,
    )


def prepare_label_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table with forward-filled survey values and country and day labels."""
    table = VersionedTable(spark, resolve_output_dir(spark, output, "label-features"))
    written = table.write(read_prepared(spark, data_dir).rows.select(*PREPARED_COLUMNS))
    log.info("prepared %d rows in %s", written.count(), table.path)
    return written


def prepare_label_features_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from each day's latest survey value, with twice the partitions.

    The result stays cached for reuse until the caller calls ``unpersist`` on it.
    """
    reports = read_reports(spark, data_dir)
    panel, labels = fit_lookups(
        reports, build_daily_panel(read_survey(spark, data_dir), LAST)
    )
    encoded = labels.encode(build_numeric_reports(reports, panel)).select(
        *PREPARED_COLUMNS
    )
    prepared = multiply_partitions(encoded, 2, *ROW_KEY).persist()
    log.info("prepared and cached %d rows", prepared.count())
    return prepared


def prepare_one_hot_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table with one-hot encoded country and day.

    The ``rows`` table stores the indicators as a sparse vector, and the ``indicators`` table
    maps vector indices to names. The returned DataFrame lists each row's active indicators.
    """
    output_dir = resolve_output_dir(spark, output, "one-hot-features")
    prepared = read_prepared(spark, data_dir)
    labels = prepared.labels
    encoded = labels.with_indicators(prepared.rows).select(
        "row_id",
        *NUMERIC_COLUMNS,
        MASK,
        "country_indicator",
        "country_position",
        "date_indicator",
        "date_position",
        one_hot_vector(POSITION_COLUMNS, labels.indicator_count).alias("indicators"),
    )
    VersionedTable(spark, f"{output_dir}/indicators").write(labels.indicator_table())
    written = VersionedTable(spark, f"{output_dir}/rows").write(encoded)
    log.info(
        "prepared %d rows with %d indicators", written.count(), labels.indicator_count
    )
    return written.drop("indicators").withColumn(
        "indicator_count", lit(labels.indicator_count)
    )


def preview_first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first prepared rows in load order, encoded with the full table's vocabularies."""
    reports = read_reports(spark, data_dir)
    subset = first_rows(reports, count, ROW_KEY)
    return _prepare_subset(subset, reports, read_survey(spark, data_dir)).select(
        *PREPARED_COLUMNS
    )


def sample_prepared_rows(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Sample exactly ``count`` prepared rows without replacement for inspection."""
    reports = read_reports(spark, data_dir)
    subset = sample_exact(reports, count, ROW_KEY, seed)
    prepared = _prepare_subset(subset, reports, read_survey(spark, data_dir))
    return prepared.select("draw", *PREPARED_COLUMNS)


def count_rows_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each preparation stage to show that joins do not drop or duplicate reports."""
    reports = read_reports(spark, data_dir)
    panel, survey_counts = build_panel_with_counts(read_survey(spark, data_dir))
    n_prepared, n_matched, n_trainable = (
        prepare_features(reports, panel.withColumn("is_matched", lit(True)))
        .rows.agg(F.count("*"), F.count("is_matched"), count_if(has_labels()))
        .first()
    )
    counts = {
        "survey_rows": survey_counts.input_rows,
        "survey_valid_rows": survey_counts.input_rows - survey_counts.rows_left_out,
        "survey_days": survey_counts.observed_days,
        "panel_rows": panel.count(),
        "report_rows": reports.count(),
        "prepared_rows": n_prepared,
        "matched_rows": n_matched,
        "trainable_rows": n_trainable,
    }
    return create_literal_df(spark, counts.items(), "stage string, n_rows bigint")


def _prepare_subset(
    subset: DataFrame, reports: DataFrame, survey: DataFrame
) -> DataFrame:
    """Prepare features for ``subset`` using vocabularies fitted on all reports."""
    panel, labels = fit_lookups(reports, build_daily_panel(survey))
    return labels.encode(build_numeric_reports(subset, panel))
