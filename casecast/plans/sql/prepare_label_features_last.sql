-- uses: prepared_reports, survey_panel_last
SELECT r.* EXCLUDE (country_name, report_day, is_test)
    REPLACE (coalesce(p.percent_wearing_mask, 0) AS percent_wearing_mask)
FROM prepared_reports r
LEFT JOIN survey_panel_last p ON country = country_name AND survey_day = report_day
