-- Each country's largest value on each observed day; null if it has none.
-- uses: survey_cells
SELECT survey_day, country, max(value) AS value FROM survey_cells GROUP BY ALL
