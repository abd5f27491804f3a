-- uses: report_lines
WITH names AS (
    SELECT row_number() OVER ()::INTEGER AS column_position, column_name
    FROM (DESCRIBE case_reports) WHERE column_name <> 'row_id'
), cells AS (
    SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS value
    FROM report_lines WHERE len(fields) = 26
)
SELECT
    column_position, column_name,
    count(*) FILTER (value = '') AS n_empty,
    count(*) FILTER (regexp_full_match(value, '[+-]?\d+')) AS n_integer,
    count(*) FILTER (regexp_full_match(value, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) - n_integer
        AS n_decimal,
    count(value) - n_empty - n_integer - n_decimal AS n_text,
    regexp_matches(column_name, '^(subregion|locality)') AS overridden,
    CASE
        WHEN overridden OR n_text > 0 THEN 'string'
        WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
        ELSE 'double'
    END AS column_type
FROM names LEFT JOIN cells ON place = column_position
GROUP BY column_position, column_name
