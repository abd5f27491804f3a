-- uses: timed_updates, prepared_reports
SELECT
    update_id, country_name, report_day, country_label, date_label,
    (country_name IS NOT NULL AND country_label IS NULL)
        OR (report_day IS NOT NULL AND date_label IS NULL) AS has_unseen
FROM timed_updates
LEFT JOIN (SELECT DISTINCT country_name, country_label FROM prepared_reports) USING (country_name)
LEFT JOIN (SELECT DISTINCT report_day, date_label FROM prepared_reports) USING (report_day)
