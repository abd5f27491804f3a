-- uses: prepare_label_features
SELECT * FROM prepare_label_features ORDER BY row_id LIMIT 5
