"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result
is written to shared storage as Parquet and read back, so losing an executor recomputes at most
part of one stage. Columns outside the ``documents`` schema are passed through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from casecast.llm.decontamination import drop_contaminated
from casecast.llm.jaccard import drop_near_duplicates
from casecast.llm.jobs import fit_language_mixture
from casecast.llm.mixing import sample_mixture
from casecast.llm.quality_rules import filter_by_quality
from casecast.llm.repeated_passages import remove_repeated_passages
from casecast.sources.tables import read_table
from casecast.storage.versioned import VersionedTable
from casecast.storage.workspace import resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or outliers in their peer group."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate group and all wordless texts; drop duplicate rows."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, drop documents this leaves empty and recompute ``n_chars``."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target weights, numbering each ``copy``. Empty ones are dropped."""
    return sample_mixture(docs, fit_language_mixture(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Build the training corpus from ``documents``, saving each stage's result under ``output``."""
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = VersionedTable(spark, f"{output_dir}/{name}").write(
            stage(spark, docs, sf_dir)
        )
    return docs
