-- uses: report_lines
WITH lines AS (
    SELECT
        file_id, line_no, reason, try_cast(fields[16] AS DOUBLE) AS cases,
        CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND fields[2] >= '0001' THEN try_cast(fields[2] AS TIMESTAMP)::DATE END AS report_day
    FROM report_lines
)
SELECT
    file_id, file_name,
    count(line_no) - count(reason) AS n_accepted,
    count(reason) AS n_rejected,
    min(report_day) FILTER (reason IS NULL) AS first_day,
    max(report_day) FILTER (reason IS NULL) AS last_day,
    coalesce(sum(cases) FILTER (reason IS NULL), 0) AS new_cases
FROM report_files LEFT JOIN lines USING (file_id)
GROUP BY file_id, file_name
