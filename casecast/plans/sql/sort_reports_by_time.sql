-- uses: timed_reports
SELECT
    row_id, location_key, report_time,
    row_number() OVER (ORDER BY report_time NULLS LAST, row_id) AS sort_position
FROM timed_reports
