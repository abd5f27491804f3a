-- uses: last_loaded_reports, survey_panel_max_pad
WITH daily AS (
    SELECT
        country_name, aggregation_level, report_day,
        count(*) AS n_locations, sum(actual) AS new_cases
    FROM last_loaded_reports
    WHERE country_name IS NOT NULL AND aggregation_level IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    (
        SELECT sum(w.new_cases) FROM daily w
        WHERE w.country_name = d.country_name AND w.aggregation_level = d.aggregation_level
            AND w.report_day BETWEEN d.report_day - 6 AND d.report_day
    ) AS cases_7_days,
    percent_wearing_mask
FROM daily d LEFT JOIN survey_panel_max_pad ON country = country_name AND survey_day = report_day
