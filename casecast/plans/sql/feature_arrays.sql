-- uses: prepare_label_features
SELECT
    row_id,
    [*COLUMNS(* EXCLUDE (row_id, new_confirmed))]::DOUBLE[] AS features,
    new_confirmed AS target
FROM prepare_label_features
