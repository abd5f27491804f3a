-- uses: prepared_names, feature_values
WITH figures AS (
    SELECT
        a.feature AS column_a, b.feature AS column_b, count(*) AS n_rows,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM feature_values a JOIN feature_values b ON a.row_id = b.row_id AND a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS column_a, b.feature AS column_b, coalesce(n_rows, 0) AS n_rows, correlation
FROM prepared_names a
JOIN prepared_names b ON a.feature < b.feature
LEFT JOIN figures ON column_a = a.feature AND column_b = b.feature
