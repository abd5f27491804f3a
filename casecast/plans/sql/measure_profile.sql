-- uses: melt_report_measures
SELECT
    coalesce(country_name, '') AS country,
    measure_name AS column_name,
    count(measure_value) AS n_present,
    count(*) FILTER (measure_value IS NULL) AS n_missing,
    count(*) FILTER (measure_value < 0) AS n_negative,
    min(measure_value) AS min_value,
    max(measure_value) AS max_value,
    avg(measure_value) AS mean_present,
    avg(coalesce(measure_value, 0)) AS mean_filled
FROM melt_report_measures JOIN case_reports USING (row_id)
GROUP BY ALL
