-- uses: prepared_reports
SELECT
    * EXCLUDE (country_name, report_day, is_test, country_label, date_label),
    'country_name_' || country_name AS country_indicator,
    country_label::INTEGER AS country_position,
    'date_' || strftime(report_day, '%Y%m%d') AS date_indicator,
    (date_label + (SELECT count(DISTINCT country_name) FROM prepared_reports))::INTEGER
        AS date_position,
    (SELECT count(DISTINCT country_name) + count(DISTINCT report_day) FROM prepared_reports)
        ::INTEGER AS indicator_count
FROM prepared_reports
