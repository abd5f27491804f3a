-- uses: timed_reports
SELECT row_id, report_date, report_time FROM timed_reports
