"""Jobs that run each corpus operator on a directory of tables with standard parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from casecast.llm.decontamination import flag_contamination
from casecast.llm.extraction import extract_articles
from casecast.llm.jaccard import JaccardJoin
from casecast.llm.language_model import score_likelihood
from casecast.llm.licenses import scan_licenses
from casecast.llm.mixing import (
    Mixture,
    fit_domain_classifier,
    fit_mixture,
    plan_mixture,
)
from casecast.llm.quality_classifier import classify_quality
from casecast.llm.quality_rules import evaluate_quality
from casecast.llm.repeated_passages import find_repeated_passages
from casecast.llm.toxicity import (
    fit_tagger,
    sample_labelled_examples,
    label_toxic_words,
    tag_toxicity,
)
from casecast.sources.tables import read_table

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and whether it is typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    deduplicated = find_repeated_passages(read_table(spark, data_dir, "documents"))
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its group of exact and near duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or lightly edited."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark"))


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document to reach the target language weights."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mixture(documents, fit_language_mixture(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality by co-training from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return classify_quality(documents, read_table(spark, data_dir, "labels"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and tag toxic spans, holding out the labels of fold 0."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold() != 0)
    tagger = fit_tagger(label_toxic_words(sample_labelled_examples(documents, labels)))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = (_assign_fold() == 0).alias("held_out")
    return tag_toxicity(documents, tagger).select(
        "doc_id", held_out, "score", predicted, "spans"
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained with fold 1 held out."""
    return score_likelihood(
        read_table(spark, data_dir, "documents"), held_out=_assign_fold() == 1
    )


def fit_language_mixture(documents: DataFrame) -> Mixture:
    """Fit sampling rates for ``LANGUAGE_WEIGHTS``, training on documents with a language label."""
    labelled = documents.select("text", col("lang").alias("domain"))
    classifier = fit_domain_classifier(labelled, list(LANGUAGE_WEIGHTS))
    return fit_mixture(documents, classifier, LANGUAGE_WEIGHTS)


def _assign_fold() -> Column:
    """Assign one of five folds by the id's CRC32, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5
