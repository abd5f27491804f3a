-- uses: timed_reports
SELECT
    location_key, max(report_day) AS last_day,
    any_value(
        COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)')
        ORDER BY report_time DESC, row_id DESC
    )
FROM timed_reports
WHERE report_day IS NOT NULL
GROUP BY location_key
