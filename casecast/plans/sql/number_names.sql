SELECT unnest([
    'new_confirmed', 'new_deceased', 'new_recovered', 'new_tested', 'new_hospitalized',
    'new_vaccinated', 'total_confirmed', 'population', 'mobility_workplaces', 'stringency_index',
    'average_temperature'
]) AS column_name
