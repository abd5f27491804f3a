"""Jobs that build the survey panel and audit its join to the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    datediff,
    desc,
    first,
    isnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from casecast.operators.features import with_mask
from casecast.operators.joins import align, materialise_lookup, left_lookup
from casecast.operators.panel import (
    LAST,
    MAX_PAD,
    MODES,
    build_combined_panel,
    fill_calendar_gaps,
    build_panel_with_counts,
    observed_values,
    aggregate_survey_daily,
    survey_countries,
)
from casecast.operators.reports import country_or_empty, with_report_day
from casecast.operators.timeseries import forward_fill_missing_days
from casecast.plans.inputs import read_reports, read_survey
from casecast.schema import MASK
from casecast.sources.tables import create_literal_df
from casecast.storage.workspace import checkpoint


def build_survey_panel_max_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum survey value per day and country, forward-filling missing days."""
    panel, _ = build_panel_with_counts(read_survey(spark, data_dir), MAX_PAD)
    return panel


def build_survey_panel_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest survey value per day and country, zero-filling missing days."""
    panel, _ = build_panel_with_counts(read_survey(spark, data_dir), LAST)
    return panel


def compare_panel_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where the two panel modes differ, with the number of affected reports."""
    panels = build_combined_panel(
        aggregate_survey_daily(read_survey(spark, data_dir), MODES)
    )
    differences = panels.filter(col("percent_max_pad") != col("percent_last"))
    report_counts = _count_reports_by_country_day(read_reports(spark, data_dir))
    join_keys = {"country_name": "country", "report_day": "survey_day"}
    return left_lookup(differences, report_counts, join_keys).fillna(0, ["n_reports"])


def survey_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per country with an observed, forward-filled, zero-filled or no survey value.

    This reveals unmatched country names and zeros that represent missing data.
    """
    survey = read_survey(spark, data_dir)
    panel = fill_calendar_gaps(aggregate_survey_daily(survey, [MAX_PAD]))
    status = (
        when(isnull("report_day"), "n_undated")
        .when(isnull("is_padded"), "n_unmatched")
        .when(isnull(MAX_PAD), "n_zero_filled")
        .when(col("is_padded"), "n_padded")
        .otherwise("n_observed")
    )
    statuses = ["n_undated", "n_unmatched", "n_observed", "n_padded", "n_zero_filled"]
    counts = (
        with_mask(_count_reports_by_country_day(read_reports(spark, data_dir)), panel)
        .groupBy(country_or_empty())
        .agg(
            F.sum("n_reports").alias("n_reports"),
            *(
                F.sum(when(status == name, col("n_reports"))).alias(name)
                for name in statuses
            ),
        )
    )
    return _with_surveyed_flag(counts, survey)


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names differing from the canonical one only in case, spacing or Unicode form.

    Each variant gets its own label and fails to join to the survey if the canonical name is in it.
    The canonical name is the survey's spelling, falling back to the most frequently reported one.
    """
    reports = read_reports(spark, data_dir).dropna(subset=["country_name"])
    counts = reports.groupBy(country_or_empty()).agg(count("*").alias("n_reports"))
    countries = _with_surveyed_flag(counts, read_survey(spark, data_dir))
    normalised_name = collate(
        trim(regexp_replace("country", r"\s+", " ")), "UNICODE_CI"
    )
    order_by = [desc("is_surveyed"), desc("n_reports"), "country"]
    window = Window.partitionBy(normalised_name).orderBy(*order_by)
    return countries.select(
        col("country").alias("country_name"),
        "n_reports",
        first("country").over(window).alias("preferred_name"),
        (first("is_surveyed").over(window) & ~col("is_surveyed")).alias(
            "misses_survey"
        ),
    ).filter(col("country_name") != col("preferred_name"))


def survey_value_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's most recent observed survey value and its age, without zero-filling.

    Forward-filling observations to the survey's last day turns the as-of join into an
    equi-join. For later reports, the join key is clamped to that last day.
    """
    observed = checkpoint(observed_values(read_survey(spark, data_dir)))
    last_day = lit(observed.agg(F.max("survey_day").cast("string")).first()[0]).cast(
        "date"
    )
    forward_filled = forward_fill_missing_days(
        observed.withColumn("known_on", col("survey_day")),
        "known_on",
        ["country"],
        last_day,
    )
    day = col("report_day")
    join_keys = {
        "country": "country_name",
        "known_on": when(day > last_day, last_day).otherwise(day),
    }
    reports = with_report_day(read_reports(spark, data_dir))
    return left_lookup(reports, materialise_lookup(forward_filled), join_keys).select(
        "row_id", "survey_day", MASK, datediff(day, "survey_day").alias("age_days")
    )


def _count_reports_by_country_day(reports: DataFrame) -> DataFrame:
    grouped = with_report_day(reports).groupBy("country_name", "report_day")
    return grouped.agg(count("*").alias("n_reports"))


def _with_surveyed_flag(counts: DataFrame, survey: DataFrame) -> DataFrame:
    """Add ``is_surveyed`` to per-country counts, zero-filling surveyed countries with no reports."""
    rows = [(country, True) for country in survey_countries(survey)]
    surveyed = create_literal_df(
        survey.sparkSession, rows, "country string, is_surveyed boolean"
    )
    return align(surveyed, counts, ["country"]).fillna(False).fillna(0)
