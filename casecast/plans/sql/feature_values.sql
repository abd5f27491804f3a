-- Target and features of the rows with both labels, in long form.
-- uses: prepared_reports
SELECT row_id, is_test, feature, value::DOUBLE AS value
FROM (
    SELECT * EXCLUDE (country_name, report_day) FROM prepared_reports
    WHERE country_label IS NOT NULL AND date_label IS NOT NULL
)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, is_test))))
