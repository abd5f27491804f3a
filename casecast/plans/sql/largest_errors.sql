-- uses: logged_pairs
SELECT
    run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY abs(actual - prediction) DESC, row_id)::INTEGER
        AS place,
    row_id, location_key, report_day, actual, prediction,
    (actual - prediction) ** 2
        / nullif(sum((actual - prediction) ** 2) OVER (PARTITION BY run_id), 0) AS error_share
FROM logged_pairs
QUALIFY place <= 20
