-- uses: timed_survey
SELECT survey_day, max(COLUMNS(* EXCLUDE (date_time, observed_at, survey_day)))
FROM timed_survey
WHERE survey_day IS NOT NULL
GROUP BY survey_day
