-- uses: survey_lines
SELECT
    file_name, observed_at, country,
    CASE WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN cell::DOUBLE END
        AS percent_wearing_mask
FROM (
    SELECT file_name, observed_at, unnest(header[2:]) AS country, unnest(fields[2:]) AS cell
    FROM survey_lines WHERE reason IS NULL
)
