-- uses: report_lines
SELECT
    file_name,
    f[1] AS location_key, f[2] AS report_date, f[3] AS wikidata, f[4] AS datacommons,
    f[5] AS country_code, f[6] AS country_name, f[7] AS subregion1_code, f[8] AS subregion1_name,
    f[9] AS subregion2_code, f[10] AS subregion2_name, f[11] AS locality_code,
    f[12] AS locality_name, f[13] AS iso_alpha_2, f[14] AS iso_alpha_3,
    f[15]::INTEGER AS aggregation_level,
    f[16]::DOUBLE AS new_confirmed, f[17]::DOUBLE AS new_deceased, f[18]::DOUBLE AS new_recovered,
    f[19]::DOUBLE AS new_tested, f[20]::DOUBLE AS new_hospitalized, f[21]::DOUBLE AS new_vaccinated,
    f[22]::DOUBLE AS total_confirmed, f[23]::DOUBLE AS population,
    f[24]::DOUBLE AS mobility_workplaces, f[25]::DOUBLE AS stringency_index,
    f[26]::DOUBLE AS average_temperature
FROM (
    SELECT file_name, [nullif(field, '') FOR field IN fields] AS f
    FROM report_lines WHERE reason IS NULL
)
