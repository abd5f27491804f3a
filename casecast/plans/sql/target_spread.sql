-- uses: target_deviations
SELECT count(*) AS n_rows, avg(actual) AS mean_actual, sum(squared_deviation) AS total_ss
FROM target_deviations
