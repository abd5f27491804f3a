-- uses: timed_reports
SELECT row_id, holdout_number, is_test FROM timed_reports
