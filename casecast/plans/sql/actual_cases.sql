-- uses: timed_reports
SELECT row_id, actual FROM timed_reports
