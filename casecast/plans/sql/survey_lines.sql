-- The lines of the survey exports, with their own fields and those of their header.
WITH lines AS (
    SELECT file_id, file_name, unnest(texts) AS line_text, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, file_name, regexp_split_to_array(file_text, '\r?\n') AS texts
          FROM survey_files)
), split AS (
    SELECT *, [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)
    ] AS fields
    FROM lines
)
SELECT
    l.*,
    h.fields AS header,
    CASE WHEN regexp_full_match(l.fields[1], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND l.fields[1] >= '0001' THEN try_cast(l.fields[1] AS TIMESTAMP) END AS observed_at,
    CASE
        WHEN l.line_no = 1 OR l.line_text = '' THEN 'skipped'
        WHEN len(l.fields) <> len(h.fields) THEN 'field_count'
        WHEN observed_at IS NULL THEN 'bad_time'
    END AS reason
FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
