-- uses: timed_updates, survey_panel_max_pad
SELECT
    update_id, location_key, country_name, report_day,
    coalesce(COLUMNS('^(new_|total_|population|mobility_|stringency_|average_|percent_)'), 0)
FROM timed_updates
LEFT JOIN survey_panel_max_pad ON country = country_name AND survey_day = report_day
