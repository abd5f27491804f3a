SELECT row_id, location_key, dense_rank() OVER (ORDER BY location_key) - 1 AS location_label
FROM case_reports
