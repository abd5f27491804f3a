-- Each usable logged prediction once, beside its report.
-- uses: timed_reports
SELECT DISTINCT run_id, row_id, scored_at, location_key, report_day, actual, prediction
FROM prediction_log JOIN timed_reports USING (row_id)
WHERE NOT isnan(prediction)
