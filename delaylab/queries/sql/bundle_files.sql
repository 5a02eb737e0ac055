-- The registry with every file that is not valid JSON as null.
SELECT bundle_id, run_id, model_id, has_model, try_cast(COLUMNS('_json$') AS JSON)
FROM model_bundles
