-- uses: prepared_reports
SELECT * EXCLUDE (country_name, report_day, is_test) FROM prepared_reports
