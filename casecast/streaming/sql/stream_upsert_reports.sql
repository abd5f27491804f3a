-- uses: upsert_report_updates
SELECT * FROM upsert_report_updates
