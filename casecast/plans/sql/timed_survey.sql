-- The wide survey with each reading's time and day, and with NaN as null.
SELECT
    date_time,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND date_time >= '0001' THEN try_cast(date_time AS TIMESTAMP) END AS observed_at,
    observed_at::DATE AS survey_day,
    CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (date_time))) THEN COLUMNS(* EXCLUDE (date_time)) END
FROM mask_survey
