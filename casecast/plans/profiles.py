"""Data profiling jobs to run before training: duplicates, missing values, drift and correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from casecast.functions.aggregates import correlation, mean, scale
from casecast.functions.numbers import nan_to_null, zero_if_missing
from casecast.ml.linear import compute_correlations
from casecast.operators.joins import materialise_lookup
from casecast.operators.panel import observed_values, survey_countries
from casecast.operators.profile import aggregate_each, sketch_each
from casecast.operators.reports import ROW_KEY, country_or_empty, filter_dated_reports
from casecast.operators.reshape import melt
from casecast.operators.sampling import split_stable
from casecast.plans.inputs import read_labelled, read_reports, read_survey, read_updates
from casecast.schema import (
    FEATURES,
    LOCATION_DAY,
    MASK,
    NUMERIC_COLUMNS,
    TARGET,
    TEXT_FIELDS,
)
from casecast.sources.tables import create_literal_df
from casecast.storage.workspace import cached_in_pieces

PERCENTILES = (1, 25, 50, 75, 99)

# A KLL sketch of this size has a maximum rank error of about 1 in 5,000.
_QUANTILE_SKETCH_SIZE = 16_384
# An HLL sketch with 2 ** 15 registers has a standard error of about 0.5%.
_SKETCH_REGISTER_BITS = 15


def repeated_location_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate location-days and check if they conflict or span the train/test split."""
    dated_df = filter_dated_reports(read_reports(spark, data_dir))
    # Duplicates are rare, so find their keys first and compare values for those rows only.
    duplicate_keys = materialise_lookup(
        dated_df.groupBy(*LOCATION_DAY).count().filter(col("count") > 1)
    )
    reports = split_stable(
        dated_df.join(duplicate_keys, list(LOCATION_DAY), "semi"), ROW_KEY
    )
    numeric_values = struct(
        *(nan_to_null(name).alias(name) for name in NUMERIC_COLUMNS)
    )
    return reports.groupBy(*LOCATION_DAY).agg(
        count("*").alias("n_rows"),
        count_distinct(numeric_values).alias("n_versions"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        (F.min("is_test") != F.max("is_test")).alias("crosses_holdout"),
    )


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns by country, including missing counts and raw and zero-filled means."""

    def build_aggregates(value: Column) -> list[Column]:
        cleaned = nan_to_null(value)
        return [
            count(cleaned).alias("n_present"),
            (count("*") - count(cleaned)).alias("n_missing"),
            count_if(cleaned < 0).alias("n_negative"),
            F.min(cleaned).alias("min_value"),
            F.max(cleaned).alias("max_value"),
            try_divide(F.sum(cleaned), count(cleaned)).alias("mean_present"),
            (zero_if_missing(F.sum(cleaned)) / count("*")).alias("mean_filled"),
        ]

    return aggregate_each(
        read_reports(spark, data_dir),
        NUMERIC_COLUMNS,
        build_aggregates,
        by=[country_or_empty()],
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the updates on the history's standardised scale, to decide when to refit."""

    def missing_rate(value: Column) -> Column:
        return avg(nan_to_null(value).isNull().cast("double"))

    def build_history_aggregates(value: Column) -> list[Column]:
        filled = zero_if_missing(value)
        return [
            mean(filled).alias("history_mean"),
            scale(filled).alias("history_scale"),
            F.min(filled).alias("lowest"),
            F.max(filled).alias("highest"),
            missing_rate(value).alias("history_missing"),
        ]

    history_stats = materialise_lookup(
        aggregate_each(
            read_reports(spark, data_dir), NUMERIC_COLUMNS, build_history_aggregates
        )
    )
    updates = read_updates(spark, data_dir).select("update_id", *NUMERIC_COLUMNS)
    filled = zero_if_missing("value")
    update_stats = (
        melt(
            updates.dropDuplicates(["update_id"]),
            [],
            "column_name",
            "value",
            NUMERIC_COLUMNS,
        )
        .join(history_stats, "column_name")
        .groupBy("column_name")
        .agg(
            mean(filled).alias("update_mean"),
            count_if(~filled.between(col("lowest"), col("highest"))).alias("n_outside"),
            missing_rate(col("value")).alias("update_missing"),
        )
    )
    mean_shift = (col("update_mean") - col("history_mean")) / col("history_scale")
    return update_stats.join(history_stats, "column_name", "right").select(
        "column_name",
        "history_mean",
        "history_scale",
        "update_mean",
        mean_shift.alias("mean_shift"),
        coalesce("n_outside", lit(0)).alias("n_out_of_range"),
        "history_missing",
        "update_missing",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the target and features to find redundant features."""
    names = sorted([TARGET, *FEATURES])
    with cached_in_pieces(read_labelled(spark, data_dir), *ROW_KEY) as df:
        correlations = compute_correlations(df, names)
    pairs = [
        (left, right, correlations.summary.n_rows, correlations.between(left, right))
        for left, right in combinations(names, 2)
    ]
    return create_literal_df(
        spark,
        pairs,
        "column_a string, column_b string, n_rows bigint, correlation double",
    )


def mask_lag_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = 28
) -> DataFrame:
    """Correlate mask wearing with mean new cases 0 to ``max_lag`` days later, by country."""
    survey = read_survey(spark, data_dir)
    lags = explode(sequence(lit(0), lit(max_lag)))
    cases = (
        filter_dated_reports(read_reports(spark, data_dir))
        .filter(col("country_name").isin(survey_countries(survey)))
        .groupBy(col("country_name").alias("country"), "report_day")
        .agg(mean(nan_to_null(TARGET)).alias("cases"))
    )
    correlations = (
        observed_values(survey)
        .withColumn("lag_days", lags)
        .withColumn("report_day", date_add("survey_day", "lag_days"))
        .join(cases, ["country", "report_day"])
        .groupBy("country", "lag_days")
        .agg(
            count("cases").alias("n_pairs"),
            correlation(MASK, "cases").alias("correlation"),
        )
    )
    countries = create_literal_df(
        spark, zip(survey_countries(survey)), "country string"
    )
    country_lags = countries.withColumn("lag_days", lags)
    return country_lags.join(correlations, ["country", "lag_days"], "left").fillna(
        0, ["n_pairs"]
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, to decide how to encode it or whether to drop it."""

    def build_aggregates(text: Column) -> list[Column]:
        # Hash first: the sketch ignores empty strings, which count as a value here.
        sketch = hll_sketch_agg(
            when(text.isNotNull(), xxhash64(text)), _SKETCH_REGISTER_BITS
        )
        return [count_if(text.isNull()).alias("n_null"), sketch.alias("sketch")]

    merge_exprs = [
        F.sum("n_null").alias("n_null"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_distinct"),
    ]
    return sketch_each(
        read_reports(spark, data_dir), TEXT_FIELDS, build_aggregates, merge_exprs
    ).fillna(0)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's percentiles to show skew that mean and stddev don't capture."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def build_aggregates(value: Column) -> list[Column]:
        cleaned = nan_to_null(value)
        return [
            count(cleaned).alias("n_values"),
            kll_sketch_agg_double(cleaned, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        ]

    n_values = zeroifnull(F.sum("n_values"))
    sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    percentiles = when(
        n_values > 0, kll_sketch_get_quantile_double(sketch, lit(probabilities))
    )
    merge_exprs = [n_values.alias("n_values"), percentiles.alias("percentiles")]
    percent_points = posexplode(lit(list(PERCENTILES))).alias("place", "percent_point")
    value = get("percentiles", "place").alias("approx_value")
    quantiles_df = sketch_each(
        read_reports(spark, data_dir), NUMERIC_COLUMNS, build_aggregates, merge_exprs
    )
    return quantiles_df.select("*", percent_points).select(
        "column_name", "percent_point", "n_values", value
    )
