-- uses: survey_calendar, survey_maxima
SELECT c.survey_day, country, coalesce(value, 0) AS percent_wearing_mask
FROM survey_calendar c JOIN survey_maxima m ON m.survey_day = c.source_day
