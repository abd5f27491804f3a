-- uses: survey_lines, load_survey_files
WITH observed AS (
    SELECT DISTINCT observed_at::DATE AS source_day FROM survey_lines WHERE reason IS NULL
), cells AS (
    SELECT country, unnest((
        SELECT generate_series(min(source_day), max(source_day), INTERVAL 1 DAY) FROM observed
    ))::DATE AS survey_day
    FROM (SELECT DISTINCT unnest(header[2:]) AS country FROM survey_lines WHERE line_no = 1)
), maxima AS (
    SELECT observed_at::DATE AS source_day, country, max(percent_wearing_mask) AS value
    FROM load_survey_files GROUP BY ALL
)
SELECT survey_day, country, coalesce(value, 0) AS percent_wearing_mask
FROM cells
ASOF JOIN observed ON survey_day >= source_day
LEFT JOIN maxima USING (source_day, country)
