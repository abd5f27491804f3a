-- uses: scaler_statistics
SELECT * FROM scaler_statistics
WHERE feature NOT IN ('percent_wearing_mask', 'country_label', 'date_label')
