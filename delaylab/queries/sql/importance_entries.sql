-- The complete entries of each importances file.
SELECT
    bundle_id, place,
    try_cast(features_json -> 'categorical' AS VARCHAR[]) AS categorical_names,
    entry ->> 'feature' AS feature,
    try_cast((entry -> 'importance')::VARCHAR AS DOUBLE) AS importance
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, importances_json -> '$[*]' AS entries FROM bundle_files)
)
WHERE feature IS NOT NULL AND importance IS NOT NULL
