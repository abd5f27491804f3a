SELECT
    row_id, report_date, country_name,
    COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)')
FROM case_reports
