-- uses: logged_pairs
SELECT
    run_id,
    count(actual) AS n_pairs,
    avg(actual) AS mean_actual,
    sum((actual - prediction) ** 2) AS residual_ss,
    var_pop(actual) * count(actual) AS total_ss,
    1 - residual_ss / nullif(total_ss, 0) AS r2
FROM (SELECT DISTINCT run_id FROM prediction_log) LEFT JOIN logged_pairs USING (run_id)
GROUP BY run_id
