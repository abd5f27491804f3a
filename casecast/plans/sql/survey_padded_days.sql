-- uses: survey_calendar, survey_daily_max
SELECT c.survey_day, d.* EXCLUDE (survey_day), is_padded
FROM survey_calendar c JOIN survey_daily_max d ON d.survey_day = c.source_day
