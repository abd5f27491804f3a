-- uses: survey_panel_max_pad, survey_panel_last
SELECT
    survey_day, country,
    p.percent_wearing_mask AS percent_max_pad, l.percent_wearing_mask AS percent_last
FROM survey_panel_max_pad p JOIN survey_panel_last l USING (survey_day, country)
