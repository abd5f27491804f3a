-- uses: survey_calendar, timed_survey
WITH latest AS (
    SELECT survey_day, arg_max(
        COLUMNS(* EXCLUDE (date_time, observed_at, survey_day)),
        (observed_at, COLUMNS(* EXCLUDE (date_time, observed_at, survey_day)))
    )
    FROM timed_survey GROUP BY survey_day
)
SELECT * EXCLUDE (source_day, is_padded) FROM survey_calendar LEFT JOIN latest USING (survey_day)
