-- uses: timed_report_lines, survey_files_to_panel
SELECT
    location_key, report_day,
    coalesce(COLUMNS('^(new_|total_|population|mobility_|stringency_|average_|percent_)'), 0),
    CASE WHEN country_name IS NOT NULL
        THEN dense_rank() OVER (ORDER BY country_name NULLS LAST) - 1 END AS country_label,
    CASE WHEN report_day IS NOT NULL
        THEN dense_rank() OVER (ORDER BY report_day NULLS LAST) - 1 END AS date_label
FROM timed_report_lines
LEFT JOIN survey_files_to_panel ON country = country_name AND survey_day = report_day
