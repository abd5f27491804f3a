-- One row per dated reading and country.
-- uses: timed_survey
SELECT observed_at, survey_day, country, value
FROM timed_survey
UNPIVOT INCLUDE NULLS (
    value FOR country IN (COLUMNS(* EXCLUDE (date_time, observed_at, survey_day)))
)
WHERE survey_day IS NOT NULL
