-- The prepared rows, still with their country, day and holdout side.
-- uses: timed_reports, survey_panel_max_pad
SELECT
    row_id, country_name, report_day, is_test,
    coalesce(COLUMNS('^(new_|total_|population|mobility_|stringency_|average_|percent_)'), 0),
    CASE WHEN country_name IS NOT NULL
        THEN dense_rank() OVER (ORDER BY country_name NULLS LAST) - 1 END AS country_label,
    CASE WHEN report_day IS NOT NULL
        THEN dense_rank() OVER (ORDER BY report_day NULLS LAST) - 1 END AS date_label
FROM timed_reports
LEFT JOIN survey_panel_max_pad ON country = country_name AND survey_day = report_day
