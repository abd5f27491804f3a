-- uses: prepared_names, feature_values
SELECT
    feature,
    count(value) AS n_train,
    CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mean,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM prepared_names LEFT JOIN (SELECT * FROM feature_values WHERE NOT is_test) USING (feature)
WHERE feature <> 'new_confirmed'
GROUP BY feature
