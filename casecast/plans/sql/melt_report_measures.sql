-- uses: timed_reports
SELECT row_id, measure_name, location_key, report_day, measure_value
FROM timed_reports
UNPIVOT INCLUDE NULLS (
    measure_value FOR measure_name
    IN (COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)'))
)
