"""Column names for the reports and their derived features."""

TARGET = "new_confirmed"
MEASURES = (
    "new_deceased",
    "new_recovered",
    "new_tested",
    "new_hospitalized",
    "new_vaccinated",
    "total_confirmed",
    "population",
    "mobility_workplaces",
    "stringency_index",
    "average_temperature",
)
NUMERIC_COLUMNS = (TARGET, *MEASURES)

MASK = "percent_wearing_mask"
LABELS = ("country_label", "date_label")
FEATURES = (*MEASURES, MASK, *LABELS)

# Codes and names below country level. The codes look numeric but have leading zeros.
SUBDIVISIONS = (
    "subregion1_code",
    "subregion1_name",
    "subregion2_code",
    "subregion2_name",
    "locality_code",
    "locality_name",
)
TEXT_FIELDS = (
    "location_key",
    "report_date",
    "wikidata",
    "datacommons",
    "country_code",
    "country_name",
    *SUBDIVISIONS,
    "iso_alpha_2",
    "iso_alpha_3",
)
LEVEL = "aggregation_level"

# Report fields, in the column order of the text exports.
REPORT_FIELDS = (*TEXT_FIELDS, LEVEL, *NUMERIC_COLUMNS)

# Location identifier columns, which are not used as features.
IDENTIFIERS = tuple(
    name
    for name in (*TEXT_FIELDS, LEVEL)
    if name not in ("report_date", "country_name")
)

# The expected grain: one report per location and day.
LOCATION_DAY = ("location_key", "report_day")
