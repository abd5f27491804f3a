-- uses: survey_cells, survey_panel_max_pad
WITH latest AS (
    SELECT survey_day, country, first(value ORDER BY observed_at DESC, value DESC) AS value
    FROM survey_cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT survey_day, country, coalesce(value, 0) AS percent_wearing_mask
FROM survey_panel_max_pad LEFT JOIN latest USING (survey_day, country)
