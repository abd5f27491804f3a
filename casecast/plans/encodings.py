"""Jobs that fit and apply categorical encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from casecast.operators.encoding import Vocabulary, one_hot_columns, rank_values
from casecast.operators.features import Labels
from casecast.operators.reports import with_report_day
from casecast.plans.inputs import read_reports, read_updates
from casecast.schema import LABELS, LEVEL
from casecast.storage.versioned import VersionedTable
from casecast.storage.workspace import resolve_output_dir


def encode_location_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode each report's location and write the vocabulary, which grows with the data."""
    reports = read_reports(spark, data_dir).select("row_id", "location_key")
    table = VersionedTable(
        spark, resolve_output_dir(spark, output, "location-vocabulary")
    )
    vocabulary = Vocabulary.from_table(
        table.write(rank_values(reports, "location_key"))
    )
    return vocabulary.encode(reports, "location_key", "location_label")


def encode_updates_with_fitted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode updates with vocabularies fitted on historical reports, flagging unseen values."""
    labels = Labels.fit(with_report_day(read_reports(spark, data_dir)))
    raw_updates = with_report_day(read_updates(spark, data_dir))
    updates = raw_updates.select("update_id", "country_name", "report_day").distinct()
    is_unseen_country, is_unseen_day = (
        isnotnull(input_col) & isnull(label_col)
        for input_col, label_col in zip(["country_name", "report_day"], LABELS)
    )
    return labels.encode(updates).withColumn(
        "has_unseen", is_unseen_country | is_unseen_day
    )


def one_hot_encode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode aggregation level, country and date into a named 0/1 column per value."""
    reports = with_report_day(read_reports(spark, data_dir)).withColumnRenamed(
        "report_day", "date"
    )
    categorical_cols = [LEVEL, "country_name", "date"]
    return one_hot_columns(
        reports.select("row_id", *categorical_cols), categorical_cols
    )
