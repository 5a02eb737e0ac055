-- Readiness, threshold and inputs of each bundle, and the default of each run.
SELECT
    bundle_id, run_id, model_id, is_ready,
    coalesce(if(is_ready, saved_threshold, NULL), 0.5) AS threshold,
    if(is_ready, list_concat(numeric_names, categorical_names), NULL) AS features,
    is_ready AND len([name FOR name IN numeric_names IF name ^@ 'w_' OR name ^@ 'dw_']) > 0
        AS needs_weather,
    row_number() OVER (
        PARTITION BY run_id
        ORDER BY is_ready DESC, list_position(['logistic', 'rf', 'hgb'], model_id) NULLS LAST, bundle_id
    ) = 1 AS is_default
FROM (
    SELECT
        *,
        has_model AND coalesce(json_type(features_json) = 'OBJECT', false) AS is_ready,
        try_cast((threshold_json -> 'threshold')::VARCHAR AS DOUBLE) AS saved_threshold,
        coalesce(try_cast(features_json -> 'numeric' AS VARCHAR[]), []) AS numeric_names,
        coalesce(try_cast(features_json -> 'categorical' AS VARCHAR[]), []) AS categorical_names
    FROM bundle_files
)
