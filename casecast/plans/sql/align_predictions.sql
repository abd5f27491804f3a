-- uses: timed_reports
WITH latest AS (
    SELECT row_id, run_id, if(isnan(prediction), NULL, prediction) AS prediction
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, run_id DESC) = 1
)
SELECT row_id, run_id, prediction, actual, (actual - prediction) ** 2 AS squared_error
FROM latest FULL JOIN timed_reports USING (row_id)
