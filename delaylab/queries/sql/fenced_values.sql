-- The values that are checked for outliers, with the side of the fences they lie on.
SELECT
    feature, "position", x, q25 AS q1, q50 AS "median", q75 AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound,
    CASE WHEN x < lower_bound - 1e-9 THEN -1 WHEN x > upper_bound + 1e-9 THEN 1 ELSE 0 END AS side
FROM numeric_feature_values JOIN describe_features USING (feature)
WHERE feature IN ('dep_hour', 'distance', 'w_tmax', 'w_prcp') AND x IS NOT NULL AND q25 <> q75
