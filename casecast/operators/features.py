"""Build numeric training features from reports and the survey panel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit

from casecast.concurrency import run_concurrently
from casecast.functions.columns import all_of
from casecast.functions.times import date_key
from casecast.operators.encoding import Vocabulary, fit_vocabularies, indicator_name
from casecast.operators.joins import materialise_lookup, left_lookup
from casecast.operators.layout import ensure_min_partitions
from casecast.operators.reports import ROW_KEY, with_report_day
from casecast.operators.reshape import drop_columns, fill_missing
from casecast.schema import IDENTIFIERS, LABELS, MASK, NUMERIC_COLUMNS

POSITION_COLUMNS = ("country_position", "date_position")
_COUNTRY_PREFIX = "country_name"
_DATE_PREFIX = "date"


def with_mask(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Left join the panel on an exact match of ``country_name`` and ``report_day``."""
    return left_lookup(
        df, panel, {"country": "country_name", "survey_day": "report_day"}
    )


def with_filled_mask(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Apply :func:`with_mask`, then fill missing numeric and unmatched survey values with 0."""
    return fill_missing(with_mask(df, panel), [*NUMERIC_COLUMNS, MASK])


def build_numeric_reports(reports: DataFrame, panel: DataFrame) -> DataFrame:
    """Drop location identifiers, add ``report_day``, join the panel and fill missing values."""
    return with_filled_mask(with_report_day(drop_columns(reports, IDENTIFIERS)), panel)


def has_labels(label_cols: Sequence[str] = LABELS) -> Column:
    """Return a predicate that all given labels are non-null, as models that use them require."""
    return all_of(isnotnull(label) for label in label_cols)


def is_trainable() -> Column:
    """Return a predicate for rows that have the country and day needed for label encoding."""
    return col("country_name").isNotNull() & col("report_day").isNotNull()


@dataclass(frozen=True)
class Labels:
    """The fitted country and day vocabularies.

    Their one-hot indicators share one index space: all countries first, then all days.
    """

    countries: Vocabulary
    days: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame) -> "Labels":
        """Fit vocabularies on the distinct ``country_name`` and ``report_day`` values."""
        return cls(*fit_vocabularies(df, ["country_name", "report_day"]))

    def encode(self, df: DataFrame, label_cols: Sequence[str] = LABELS) -> DataFrame:
        """Add the country and day labels; null for a null or unseen value."""
        country_label, date_label = label_cols
        df = self.countries.encode(df, "country_name", country_label)
        return self.days.encode(df, "report_day", date_label)

    @property
    def indicator_count(self) -> int:
        """The number of 0/1 indicators."""
        return self.countries.size + self.days.size

    def indicator_names(self) -> tuple[str, ...]:
        """Return all indicator names in position order."""
        return (
            *(
                indicator_name(_COUNTRY_PREFIX, country)
                for country in self.countries.values
            ),
            *(indicator_name(_DATE_PREFIX, day) for day in self.days.values),
        )

    def indicator_table(self) -> DataFrame:
        """Return one row per indicator with its ``position`` and name."""
        value, label = col("value"), col("label")
        countries = self.countries.table.select(label, _country_indicator(value))
        days = self.days.table.select(
            label + self.countries.size, _date_indicator(value)
        )
        return countries.union(days).toDF("position", "indicator")

    def positions(self, label_cols: Sequence[str] = LABELS) -> tuple[Column, Column]:
        """Compute the country and day indicator positions from their label columns."""
        country, day = map(col, label_cols)
        return country.cast("int"), (day + self.countries.size).cast("int")

    def with_indicators(self, encoded_df: DataFrame) -> DataFrame:
        """Add the names and positions of the active indicators to label-encoded rows."""
        country_position, date_position = self.positions()
        return encoded_df.withColumns(
            {
                "country_indicator": _country_indicator(col("country_name")),
                "country_position": country_position,
                "date_indicator": _date_indicator(col("report_day")),
                "date_position": date_position,
            }
        )


def _country_indicator(country: Column) -> Column:
    return concat(lit(f"{_COUNTRY_PREFIX}_"), country)


def _date_indicator(day: Column) -> Column:
    return concat(lit(f"{_DATE_PREFIX}_"), date_key(day))


@dataclass(frozen=True)
class PreparedFeatures:
    """One row of numeric features per report, and the vocabularies used to encode them.

    In addition to the target and features, ``rows`` retains the row key, ``country_name`` and
    ``report_day``.
    """

    rows: DataFrame
    labels: Labels


def prepare_features(reports: DataFrame, panel: DataFrame) -> PreparedFeatures:
    """Join the panel, drop identifiers, zero-fill missing values and label-encode country and day.

    With a typically sized panel and vocabularies, all three joins are broadcast joins.
    """
    lookup_df, labels = fit_lookups(reports, panel)
    numeric_df = build_numeric_reports(
        ensure_min_partitions(reports, *ROW_KEY), lookup_df
    )
    return PreparedFeatures(labels.encode(numeric_df), labels)


def fit_lookups(reports: DataFrame, panel: DataFrame) -> tuple[DataFrame, Labels]:
    """Materialise the panel and fit the report vocabularies concurrently, both with join hints."""
    lookup_df, labels = run_concurrently(
        reports.sparkSession,
        lambda: materialise_lookup(panel),
        lambda: Labels.fit(with_report_day(reports)),
    )
    return lookup_df, labels
