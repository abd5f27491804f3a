-- uses: timed_reports, feature_values, scaler_statistics
SELECT * FROM (
    SELECT row_id, v.is_test, actual AS target, feature, (value - mean) / scale AS scaled
    FROM feature_values v JOIN scaler_statistics USING (feature) JOIN timed_reports USING (row_id)
)
PIVOT (first(scaled) FOR feature IN (
    'new_deceased', 'new_recovered', 'new_tested', 'new_hospitalized', 'new_vaccinated',
    'total_confirmed', 'population', 'mobility_workplaces', 'stringency_index',
    'average_temperature', 'percent_wearing_mask', 'country_label', 'date_label'
))
