-- uses: timed_reports
SELECT row_id, report_day, strftime(report_day, '%Y%m%d') AS date_key FROM timed_reports
