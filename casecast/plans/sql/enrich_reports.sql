-- uses: timed_reports, survey_panel_max_pad
SELECT row_id, location_key, country_name, report_day, new_confirmed, percent_wearing_mask
FROM timed_reports
LEFT JOIN survey_panel_max_pad ON country = country_name AND survey_day = report_day
