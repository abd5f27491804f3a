-- uses: number_names
SELECT column_name AS feature FROM number_names
UNION ALL SELECT unnest(['percent_wearing_mask', 'country_label', 'date_label'])
