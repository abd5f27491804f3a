-- uses: timed_reports, location_calendar
WITH absent AS (
    SELECT
        location_key, report_day,
        report_day - row_number() OVER (PARTITION BY location_key ORDER BY report_day)::INTEGER
            AS stretch
    FROM location_calendar ANTI JOIN timed_reports USING (location_key, report_day)
)
SELECT
    location_key, min(report_day) AS gap_start, max(report_day) AS gap_end,
    count(*)::INTEGER AS gap_days
FROM absent
GROUP BY location_key, stretch
