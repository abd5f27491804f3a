-- Every day from each location's first to its last.
-- uses: timed_reports
SELECT
    location_key,
    unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS report_day
FROM timed_reports
GROUP BY location_key
