-- uses: timed_reports, survey_maxima
SELECT
    row_id,
    max(survey_day) AS survey_day,
    arg_max(value, survey_day) AS percent_wearing_mask,
    min(report_day - survey_day)::INTEGER AS age_days
FROM timed_reports
LEFT JOIN survey_maxima
    ON country = country_name AND survey_day <= report_day AND value IS NOT NULL
GROUP BY row_id
