-- uses: timed_reports
SELECT
    location_key, report_day,
    count(*) AS n_rows,
    count(DISTINCT [*COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)')])
        AS n_versions,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id,
    bool_or(is_test) AND bool_or(NOT is_test) AS crosses_holdout
FROM timed_reports
WHERE report_day IS NOT NULL
GROUP BY location_key, report_day
HAVING count(*) > 1
