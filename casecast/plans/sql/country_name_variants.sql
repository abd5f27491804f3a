-- uses: surveyed_countries
WITH names AS (
    SELECT country_name, count(row_id) AS n_reports, count(*) > count(row_id) AS is_surveyed
    FROM (
        SELECT country_name, row_id FROM case_reports WHERE country_name IS NOT NULL
        UNION ALL SELECT country, NULL FROM surveyed_countries
    )
    GROUP BY country_name
)
SELECT
    country_name,
    n_reports,
    first_value(country_name) OVER alike AS preferred_name,
    first_value(is_surveyed) OVER alike AND NOT is_surveyed AS misses_survey
FROM names
WINDOW alike AS (
    PARTITION BY lower(nfc_normalize(trim(regexp_replace(country_name, '\s+', ' ', 'g'), ' ')))
    ORDER BY is_surveyed DESC, n_reports DESC, country_name
)
QUALIFY country_name <> preferred_name
