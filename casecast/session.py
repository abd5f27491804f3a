"""Spark session configuration for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Shuffle joins rely on these two AQE settings to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a call site for every column expression costs more than many small stages do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat many stages, whose compiled code would be evicted at the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """A builder with these settings. Master and ``spark.checkpoint.dir`` come from the cluster."""
    return SparkSession.builder.appName("casecast").config(map=SPARK_CONFIG)
