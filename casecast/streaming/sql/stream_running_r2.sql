-- uses: logged_pairs
SELECT
    run_id, hour_start,
    count(*) OVER this_hour AS n_pairs,
    sqrt(avg((actual - prediction) ** 2) OVER this_hour) AS rmse,
    1 - avg((actual - prediction) ** 2) OVER so_far / nullif(var_pop(actual) OVER so_far, 0)
        AS running_r2
FROM (SELECT *, date_trunc('hour', scored_at) AS hour_start FROM logged_pairs)
WINDOW
    this_hour AS (PARTITION BY run_id, hour_start),
    so_far AS (PARTITION BY run_id ORDER BY hour_start)
QUALIFY row_number() OVER this_hour = 1
