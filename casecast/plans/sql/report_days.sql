-- uses: timed_reports
SELECT row_id, report_date, report_day FROM timed_reports
