-- uses: report_lines
SELECT file_id, line_no, reason, bad_column, line_text FROM report_lines WHERE reason IS NOT NULL
