-- uses: timed_reports
SELECT *, squared_deviation / nullif(sum(squared_deviation) OVER (), 0) AS variance_share
FROM (
    SELECT row_id, actual, (actual - avg(actual) OVER ()) ** 2 AS squared_deviation
    FROM timed_reports
)
