-- The missing share of each model feature.
SELECT feature, "position", 'numeric' AS kind, count(*) - count(x) AS n_missing,
    n_missing / count(*) AS missing_rate, "position" <= 6 OR count(x) > 0 AS is_used
FROM numeric_feature_values GROUP BY 1, 2
UNION ALL
SELECT feature, "position", 'categorical', count(*) FILTER (category = 'nan') AS n_missing,
    n_missing / count(*), true
FROM categorical_feature_values GROUP BY 1, 2
