-- uses: last_loaded_reports, upsert_report_updates, survey_panel_max_pad
WITH reports AS (
    SELECT 'old' AS state, * FROM last_loaded_reports
    UNION ALL BY NAME SELECT 'new' AS state, * FROM upsert_report_updates
), prepared AS (
    SELECT
        state, location_key, report_day,
        coalesce(COLUMNS('^(new_|total_|population|mobility_|stringency_|average_|percent_)'), 0),
        CASE WHEN country_name IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY state ORDER BY country_name NULLS LAST) - 1
        END AS country_label,
        dense_rank() OVER (PARTITION BY state ORDER BY report_day) - 1 AS date_label
    FROM reports
    LEFT JOIN survey_panel_max_pad ON country = country_name AND survey_day = report_day
), old_rows AS (
    SELECT * EXCLUDE (state) FROM prepared WHERE state = 'old'
), new_rows AS (
    SELECT * EXCLUDE (state) FROM prepared WHERE state = 'new'
)
SELECT
    n.location_key, n.report_day,
    CASE
        WHEN o.location_key IS NULL THEN 'inserted'
        WHEN o IS NOT DISTINCT FROM n THEN 'unchanged'
        ELSE 'updated'
    END AS change_type,
    n.* EXCLUDE (location_key, report_day)
FROM new_rows n
LEFT JOIN old_rows o ON o.location_key = n.location_key AND o.report_day = n.report_day
