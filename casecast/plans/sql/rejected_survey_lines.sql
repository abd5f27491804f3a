-- uses: survey_lines
SELECT file_id, line_no, reason, line_text FROM survey_lines WHERE reason <> 'skipped'
