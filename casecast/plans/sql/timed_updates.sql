-- Each update once, with its day and with NaN as null.
SELECT DISTINCT
    update_id, issued_at, location_key, country_name,
    CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND report_date >= '0001' THEN try_cast(report_date AS TIMESTAMP)::DATE END AS report_day,
    CASE WHEN NOT isnan(COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)'))
        THEN COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)') END
FROM report_updates
