-- Every day from the survey's first to its last, with the nearest observed day not after it.
-- uses: timed_survey
WITH observed AS (
    SELECT DISTINCT survey_day AS source_day FROM timed_survey WHERE survey_day IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(source_day), max(source_day), INTERVAL 1 DAY))::DATE AS day
    FROM observed
)
SELECT day AS survey_day, source_day, day <> source_day AS is_padded
FROM days ASOF JOIN observed ON day >= source_day
