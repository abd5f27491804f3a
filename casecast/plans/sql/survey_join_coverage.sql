-- uses: timed_reports, survey_calendar, survey_maxima, surveyed_countries
WITH sources AS (
    SELECT
        coalesce(country_name, '') AS country,
        CASE
            WHEN report_day IS NULL THEN 'undated'
            WHEN m.country IS NULL THEN 'unmatched'
            WHEN value IS NOT NULL AND NOT is_padded THEN 'observed'
            WHEN value IS NOT NULL THEN 'padded'
            ELSE 'zero'
        END AS source
    FROM timed_reports
    LEFT JOIN survey_calendar c ON c.survey_day = report_day
    LEFT JOIN survey_maxima m ON m.survey_day = c.source_day AND m.country = country_name
)
SELECT
    country,
    bool_or(s.country IS NOT NULL) AS is_surveyed,
    count(source) AS n_reports,
    count(*) FILTER (source = 'undated') AS n_undated,
    count(*) FILTER (source = 'unmatched') AS n_unmatched,
    count(*) FILTER (source = 'observed') AS n_observed,
    count(*) FILTER (source = 'padded') AS n_padded,
    count(*) FILTER (source = 'zero') AS n_zero_filled
FROM sources FULL JOIN surveyed_countries s USING (country)
GROUP BY country
