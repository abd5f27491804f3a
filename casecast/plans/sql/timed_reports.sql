-- The history with its time, day and holdout side, and with NaN as null.
SELECT
    COLUMNS('^(row_id|location_key|report_date|country_name|aggregation_level)$'),
    CASE WHEN NOT isnan(COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)'))
        THEN COLUMNS('^(new_|total_|population|mobility_|stringency_|average_)') END,
    CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND report_date >= '0001' THEN try_cast(report_date AS TIMESTAMP) END AS report_time,
    report_time::DATE AS report_day,
    CASE WHEN NOT isnan(new_confirmed) THEN new_confirmed ELSE 0 END AS actual,
    ('0x' || md5('42|' || row_id)[:8])::BIGINT AS holdout_number,
    holdout_number <= 1417339207 AS is_test
FROM case_reports
