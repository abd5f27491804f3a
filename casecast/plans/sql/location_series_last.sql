-- uses: timed_reports, location_calendar
SELECT
    location_key, report_day, count(row_id) AS n_reports,
    coalesce(any_value(
        COLUMNS('^new_(confirmed|deceased|recovered|tested|hospitalized)$')
        ORDER BY report_time DESC, row_id DESC
    ), 0)
FROM location_calendar LEFT JOIN timed_reports USING (location_key, report_day)
GROUP BY ALL
