WITH stored AS (
    SELECT *, flatten([flatten(l.weights) || l.bias FOR l IN stored_model.layers]) AS parameters
    FROM model_runs WHERE stored_model IS NOT NULL
)
SELECT
    run_id, experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY started_at, run_id)::INTEGER AS run_seq,
    run_seq = count(*) OVER (PARTITION BY experiment) AS is_latest,
    len(stored_model.inputs)::INTEGER AS n_inputs,
    array_to_string([len(l.bias) FOR l IN stored_model.layers], ',') AS layer_sizes,
    len(parameters) AS n_parameters,
    sqrt(list_sum([p * p FOR p IN parameters])) AS parameter_norm
FROM stored
