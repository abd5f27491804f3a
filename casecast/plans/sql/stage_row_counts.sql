-- uses: timed_survey, enrich_reports, prepare_label_features
SELECT 'survey_rows' AS stage, count(*) AS n_rows FROM mask_survey
UNION ALL SELECT 'survey_valid_rows', count(survey_day) FROM timed_survey
UNION ALL SELECT 'survey_days', count(DISTINCT survey_day) FROM timed_survey
UNION ALL SELECT 'panel_rows', count(*) FROM survey_panel_max_pad
UNION ALL SELECT 'report_rows', count(*) FROM case_reports
UNION ALL SELECT 'prepared_rows', count(*) FROM prepare_label_features
UNION ALL SELECT 'matched_rows', count(percent_wearing_mask) FROM enrich_reports
UNION ALL SELECT 'trainable_rows', count(country_label + date_label) FROM prepare_label_features
