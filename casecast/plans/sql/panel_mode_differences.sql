-- uses: both_panels, survey_calendar, timed_reports
SELECT survey_day, country, percent_max_pad, percent_last, is_padded, count(row_id) AS n_reports
FROM both_panels
JOIN survey_calendar USING (survey_day)
LEFT JOIN timed_reports ON country_name = country AND report_day = survey_day
WHERE percent_max_pad <> percent_last
GROUP BY ALL
