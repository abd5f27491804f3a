-- uses: timed_reports
SELECT row_id, coalesce(COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)'), 0)
FROM timed_reports
