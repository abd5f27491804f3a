"""Jobs that evaluate earlier model runs from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct, try_divide

from casecast.functions.errors import ErrorMetrics, squared_error
from casecast.functions.numbers import nan_to_null
from casecast.functions.times import parse_day
from casecast.operators.joins import align, never_broadcast
from casecast.operators.merging import latest_per_key
from casecast.operators.ranking import top_per_group
from casecast.operators.reports import ROW_KEY, actual
from casecast.plans.inputs import read_prediction_log, read_reports
from casecast.storage.workspace import checkpoint


def deduplicate_predictions(log_df: DataFrame) -> DataFrame:
    """Deduplicate predictions by run and row, converting NaN to null. Supports streaming input."""
    cleaned = log_df.withColumn("prediction", nan_to_null("prediction"))
    return cleaned.dropDuplicates(["run_id", "row_id"])


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each row's latest logged prediction to its actual case count."""
    log_df = read_prediction_log(spark, data_dir).withColumn(
        "prediction", nan_to_null("prediction")
    )
    latest = latest_per_key(log_df, ROW_KEY, ["scored_at", "run_id"])
    actuals = read_reports(spark, data_dir).select("row_id", actual())
    return align(latest, actuals, ROW_KEY).select(
        "row_id",
        "run_id",
        "prediction",
        "actual",
        squared_error().alias("squared_error"),
    )


def compute_r2_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums of squares and R2 for each logged run, over reports that still exist."""
    actuals = read_reports(spark, data_dir).select("row_id", actual())
    predictions = _deduplicate_predictions_by_row_id(
        read_prediction_log(spark, data_dir)
    )
    joined = predictions.join(never_broadcast(actuals), "row_id", "left")
    metrics = ErrorMetrics()
    return joined.groupBy("run_id").agg(
        metrics.count().alias("n_pairs"),
        metrics.mean_actual(),
        metrics.residual_ss(),
        metrics.total_ss(),
        metrics.r2(),
    )


def find_largest_errors(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return each run's largest prediction errors and their share of its total squared error."""
    report_cols = ["location_key", "report_date"]
    reports = read_reports(spark, data_dir).select("row_id", *report_cols, actual())
    predictions = _deduplicate_predictions_by_row_id(
        read_prediction_log(spark, data_dir)
    )
    joined = checkpoint(predictions.dropna().join(never_broadcast(reports), "row_id"))
    order_by = [F.abs(col("actual") - col("prediction")).desc(), "row_id"]
    top_errors = top_per_group(joined, ["run_id"], order_by, count, "place")
    return top_errors.join(
        joined.groupBy("run_id").agg(ErrorMetrics().residual_ss()), "run_id"
    ).select(
        "run_id",
        "place",
        "row_id",
        "location_key",
        parse_day("report_date").alias("report_day"),
        "actual",
        "prediction",
        try_divide(squared_error(), "residual_ss").alias("error_share"),
    )


def _deduplicate_predictions_by_row_id(log_df: DataFrame) -> DataFrame:
    """Deduplicate predictions by run and row, leaving them partitioned for a join on ``row_id``.

    Partial aggregation removes duplicates before the shuffle. Each row's set has one entry per run.
    """
    log_entry = struct("run_id", nan_to_null("prediction").alias("prediction"))
    entries_by_row = log_df.groupBy("row_id").agg(
        collect_set(log_entry).alias("logged")
    )
    return entries_by_row.select("row_id", inline("logged"))
