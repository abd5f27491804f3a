-- uses: last_loaded_reports
WITH spans (baseline, nearest, farthest) AS (
    VALUES ('previous_day', 1, 1), ('same_weekday', 7, 7), ('week_mean', 1, 7)
), forecasts AS (
    SELECT baseline, location_key, report_day + ahead AS report_day, avg(actual) AS prediction
    FROM last_loaded_reports,
        (SELECT baseline, unnest(generate_series(nearest, farthest))::INTEGER AS ahead FROM spans)
    GROUP BY 1, 2, 3
), scored AS (
    SELECT baseline, actual, prediction
    FROM forecasts JOIN last_loaded_reports USING (location_key, report_day)
)
SELECT
    baseline,
    count(prediction) AS n_rows,
    avg(abs(actual - prediction)) AS mae,
    1 - avg((actual - prediction) ** 2) / nullif(var_pop(actual), 0) AS r2
FROM spans LEFT JOIN scored USING (baseline)
GROUP BY baseline
