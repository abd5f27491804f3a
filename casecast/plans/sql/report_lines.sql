-- The data lines of the report exports, with their fields and what is wrong with them.
-- uses: number_names
WITH lines AS (
    SELECT file_id, file_name, unnest(texts) AS line_text, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, file_name, regexp_split_to_array(file_text, '\r?\n') AS texts
          FROM report_files)
), split AS (
    SELECT *, [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS fields
    FROM lines WHERE line_no > 1 AND line_text <> ''
), checked AS (
    SELECT *, CASE
        WHEN len(fields) <> 26 THEN NULL
        WHEN fields[15] <> '' AND NOT (
            regexp_full_match(fields[15], '[+-]?\d+') AND try_cast(fields[15] AS INTEGER) NOTNULL
        ) THEN 'aggregation_level'
        ELSE (SELECT list(column_name) FROM number_names)[list_position(
            [regexp_full_match(f, '([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)?') FOR f IN fields[16:]], false
        )]
    END AS bad_column
    FROM split
)
SELECT
    *,
    CASE WHEN len(fields) <> 26 THEN 'field_count' WHEN bad_column NOTNULL THEN 'bad_number' END
        AS reason
FROM checked
