"""Streaming model scoring and monitoring: predictions, running metrics and scaler statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, try_divide
from pyspark.sql.streaming import DataStreamWriter

from casecast.functions.errors import ErrorMetrics
from casecast.functions.times import truncate_to_hour
from casecast.ml.runs import DEFAULT_EXPERIMENT, Run, latest_run
from casecast.ml.scaling import scaler_table, scaling_statistics
from casecast.operators.features import is_trainable, with_filled_mask
from casecast.operators.joins import never_broadcast
from casecast.operators.reports import ROW_KEY, actual, with_report_day
from casecast.operators.reshape import fill_missing
from casecast.operators.sampling import split_stable, filter_train_rows
from casecast.plans.inputs import read_panel, read_reports, read_runs
from casecast.plans.prediction_logs import deduplicate_predictions
from casecast.plans.stored_runs import PREDICTION_SCHEMA, predictions
from casecast.schema import MEASURES, NUMERIC_COLUMNS
from casecast.sources.tables import create_literal_df, table_path
from casecast.storage.workspace import cached, resolve_output_dir
from casecast.streaming.base import StreamProcessor

_REPORT_COLUMNS = ("row_id", "report_date", "country_name", *NUMERIC_COLUMNS)


class ScoringStream(StreamProcessor):
    """Appends a prediction for each incoming report, using a fixed run and a static panel."""

    def __init__(self, spark: SparkSession, folder: str, run: Run, panel: DataFrame):
        super().__init__(spark, folder)
        self._run = run
        self._panel = panel

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = predictions(
            self._run, with_filled_mask(with_report_day(stream), self._panel)
        )
        return scored_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/predictions"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/predictions")


class ScalerStream(StreamProcessor):
    """Maintains each measure's mean and scale over the training rows in a single state row."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, _: int) -> None:
            self.table("statistics").write(scaler_table(batch_df, MEASURES))

        trainable_df = with_report_day(stream).filter(is_trainable())
        train_df = fill_missing(
            filter_train_rows(split_stable(trainable_df, ROW_KEY)), MEASURES
        )
        stats_df = scaling_statistics(train_df, MEASURES)
        return stats_df.writeStream.outputMode("complete").foreachBatch(write_batch)

    def read(self) -> DataFrame:
        return self.table("statistics").read()


class RunningScoreStream(StreamProcessor):
    """Maintains each run's hourly RMSE and running R2 from a stream of logged predictions.

    ``actuals`` is a static table of ``row_id`` and ``actual``. A late prediction updates its
    event-time hour and therefore all later running scores. Duplicates are counted only once.
    """

    remembers_keys = True

    def __init__(self, spark: SparkSession, folder: str, actuals: DataFrame):
        super().__init__(spark, folder)
        self._actuals = actuals

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def write_batch(hours: DataFrame, _: int) -> None:
            self.table("scores").write(_compute_running_scores(hours))

        metrics = ErrorMetrics()
        hourly_df = (
            deduplicate_predictions(stream.dropna(subset=["prediction"]))
            .join(never_broadcast(self._actuals), "row_id")
            .groupBy("run_id", truncate_to_hour("scored_at").alias("hour_start"))
            .agg(
                metrics.count().alias("n_pairs"),
                metrics.rmse(),
                metrics.mean_actual(),
                metrics.residual_ss(),
                metrics.total_ss(),
            )
        )
        return hourly_df.writeStream.outputMode("complete").foreachBatch(write_batch)

    def read(self) -> DataFrame:
        return self.table("scores").read()


def _compute_running_scores(hours: DataFrame) -> DataFrame:
    """Compute each run's running R2 by pooling within-hour and between-hour sums of squares.

    Means are centred on the first hour's mean to avoid precision loss on large constant values.
    """
    window = Window.partitionBy("run_id").orderBy("hour_start")
    n_pairs = col("n_pairs")
    offset = col("offset")
    offset_sum = F.sum(n_pairs * offset).over(window)
    shifted_ss = F.sum(col("total_ss") + n_pairs * offset * offset).over(window)
    total_ss = shifted_ss - offset_sum * offset_sum / F.sum(n_pairs).over(window)
    running_r2 = 1 - try_divide(F.sum("residual_ss").over(window), total_ss)
    centred_df = hours.withColumn(
        "offset", col("mean_actual") - first("mean_actual").over(window)
    )
    return centred_df.select(
        "run_id", "hour_start", "n_pairs", "rmse", running_r2.alias("running_r2")
    )


def stream_score_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    store: str | None = None,
) -> DataFrame:
    """Predict new cases for incoming reports using the experiment's latest stored model."""
    run = latest_run(read_runs(spark, data_dir, store), experiment)
    if run is None:
        return create_literal_df(spark, [], PREDICTION_SCHEMA)
    folder = resolve_output_dir(spark, output, "scoring-stream")
    processor = ScoringStream(spark, folder, run, read_panel(spark, data_dir))
    return processor.replay(table_path(data_dir, "case_reports"), _REPORT_COLUMNS)


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the scaler statistics incrementally as reports arrive, without rereading history."""
    processor = ScalerStream(spark, resolve_output_dir(spark, output, "scaler-stream"))
    return processor.replay(table_path(data_dir, "case_reports"), _REPORT_COLUMNS)


def stream_running_r2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each run's hourly RMSE and running R2 by streaming the prediction log."""
    folder = resolve_output_dir(spark, output, "score-stream")
    # Partition and sort the actuals by the join key once so no micro-batch has to shuffle them.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    actuals = read_reports(spark, data_dir).select("row_id", actual())
    with cached(
        actuals.repartition(n_partitions, "row_id").sortWithinPartitions("row_id")
    ) as cached_actuals:
        processor = RunningScoreStream(spark, folder, cached_actuals)
        return processor.replay(table_path(data_dir, "prediction_log"))
