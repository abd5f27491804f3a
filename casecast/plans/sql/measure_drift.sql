-- uses: number_names, melt_report_measures, timed_updates
WITH history AS (
    SELECT
        measure_name AS column_name,
        min(filled) AS lowest,
        max(filled) AS highest,
        avg(filled) AS history_mean,
        CASE WHEN lowest = highest THEN 1 ELSE stddev_pop(filled) END AS history_scale,
        1 - count(measure_value) / count(*) AS history_missing
    FROM (SELECT *, coalesce(measure_value, 0) AS filled FROM melt_report_measures)
    GROUP BY measure_name
), arrivals AS (
    SELECT column_name, coalesce(value, 0) AS filled, (value IS NULL)::INTEGER AS is_missing
    FROM timed_updates
    UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)'))
    )
)
SELECT
    column_name, history_mean, history_scale,
    avg(filled) AS update_mean,
    (avg(filled) - history_mean) / history_scale AS mean_shift,
    count(*) FILTER (filled < lowest OR filled > highest) AS n_out_of_range,
    history_missing,
    avg(is_missing) AS update_missing
FROM number_names LEFT JOIN history USING (column_name) LEFT JOIN arrivals USING (column_name)
GROUP BY column_name, history_mean, history_scale, history_missing
