-- uses: timed_survey
SELECT date_time, observed_at, survey_day FROM timed_survey
