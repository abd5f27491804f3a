-- uses: timed_reports
SELECT row_id, actual AS new_confirmed, 100000 * actual / nullif(population, 0) AS cases_per_100k
FROM timed_reports
