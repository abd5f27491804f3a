-- uses: number_names, melt_report_measures
SELECT column_name, sum(measure_value) AS total
FROM number_names LEFT JOIN melt_report_measures ON measure_name = column_name
GROUP BY column_name
