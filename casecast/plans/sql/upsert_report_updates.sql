-- uses: last_loaded_reports, timed_updates
WITH winners AS (
    SELECT * FROM timed_updates
    WHERE report_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_key, report_day ORDER BY issued_at DESC, update_id DESC
    ) = 1
), merged AS (
    SELECT 'update' AS origin, update_id AS source_id, * FROM winners
    UNION ALL BY NAME
    SELECT 'history' AS origin, row_id AS source_id, *
    FROM last_loaded_reports ANTI JOIN winners USING (location_key, report_day)
)
SELECT
    location_key, report_day, origin, source_id, country_name,
    COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)')
FROM merged
