-- uses: timed_reports
SELECT * FROM timed_reports
WHERE report_day IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY location_key, report_day)
