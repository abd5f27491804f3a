-- uses: timed_reports, location_calendar
WITH daily AS (
    SELECT
        location_key, report_day,
        coalesce(max(COLUMNS('^(total_|mobility_|stringency_|average_)')), 0)
    FROM timed_reports WHERE report_day IS NOT NULL GROUP BY ALL
)
SELECT c.*, c.report_day <> d.report_day AS is_padded, d.* EXCLUDE (location_key, report_day)
FROM location_calendar c
ASOF JOIN daily d ON c.location_key = d.location_key AND c.report_day >= d.report_day
