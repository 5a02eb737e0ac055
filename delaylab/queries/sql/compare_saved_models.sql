-- Saved metrics ranked within each run.
SELECT
    bundle_id, run_id, model_id,
    coalesce(try_cast((metrics_json -> 'accuracy')::VARCHAR AS DOUBLE), 0) AS accuracy,
    coalesce(try_cast((metrics_json -> 'precision')::VARCHAR AS DOUBLE), 0) AS "precision",
    coalesce(try_cast((metrics_json -> 'recall')::VARCHAR AS DOUBLE), 0) AS recall,
    coalesce(try_cast((metrics_json -> 'f1')::VARCHAR AS DOUBLE), 0) AS f1,
    row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, bundle_id)::INT AS f1_rank,
    try_cast((selection_json -> '$.reduced_metrics.f1')::VARCHAR AS DOUBLE) AS reduced_f1,
    f1 - reduced_f1 AS f1_drop
FROM bundle_files
WHERE json_type(metrics_json) = 'OBJECT'
