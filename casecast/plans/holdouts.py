"""Jobs that split reports into train and test sets and standardise both with the same scaler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casecast.ml.scaling import scaler_table, scaling_statistics, standardise, summarise
from casecast.ml.stored import LABEL_INPUTS
from casecast.operators.reports import ROW_KEY
from casecast.operators.sampling import (
    holdout_number,
    is_test_row,
    split_exact,
    filter_train_rows,
)
from casecast.plans.inputs import read_reports, read_stable_split
from casecast.schema import FEATURES, TARGET


def split_exact_fraction(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly assign exactly 33% of the reports, rounded up, to the test set."""
    reports = read_reports(spark, data_dir).select("row_id", "country_name")
    return split_exact(reports, ROW_KEY, seed)


def split_stable_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about a third of the reports by ID hash, so scores are comparable across runs."""
    split_cols = {
        "holdout_number": holdout_number(ROW_KEY),
        "is_test": is_test_row(ROW_KEY),
    }
    return read_reports(spark, data_dir).select("row_id").withColumns(split_cols)


def compute_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and scale on the training set of the stable split."""
    train_df = filter_train_rows(read_stable_split(spark, data_dir))
    return scaler_table(scaling_statistics(train_df, FEATURES), FEATURES)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features using training set statistics and return them with the target."""
    split_df = read_stable_split(spark, data_dir)
    summary = summarise(filter_train_rows(split_df), FEATURES)
    scaled_df = standardise(split_df, summary.scaler(LABEL_INPUTS)).filter(
        lit(summary.n_rows > 0)
    )
    return scaled_df.select("row_id", "is_test", col(TARGET).alias("target"), *FEATURES)
