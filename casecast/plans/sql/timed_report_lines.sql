-- The accepted report lines with their day.
-- uses: load_report_files
SELECT
    *,
    CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND report_date >= '0001' THEN try_cast(report_date AS TIMESTAMP)::DATE END AS report_day
FROM load_report_files
