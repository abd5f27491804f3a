-- uses: timed_reports, survey_maxima, surveyed_countries
WITH daily AS (
    SELECT country_name, report_day, avg(new_confirmed) AS cases
    FROM timed_reports WHERE new_confirmed IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT country, (report_day - survey_day)::INTEGER AS lag_days, value, cases
    FROM survey_maxima JOIN daily ON country_name = country
    WHERE value IS NOT NULL
)
SELECT
    country, lag_days, count(cases) AS n_pairs,
    CASE WHEN min(value) < max(value) AND min(cases) < max(cases)
        THEN corr(value, cases) END AS correlation
FROM (SELECT country, unnest(range(29))::INTEGER AS lag_days FROM surveyed_countries)
LEFT JOIN pairs USING (country, lag_days)
GROUP BY ALL
