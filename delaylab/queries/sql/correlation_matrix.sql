-- Pairwise correlations of the key features and the label.
WITH cells AS (
    SELECT row_id, feature, x FROM numeric_feature_values
    WHERE feature IN ('dep_hour', 'month', 'day_of_week', 'distance', 'w_tmax', 'w_prcp')
    UNION ALL
    SELECT row_id, 'is_delayed', is_delayed FROM clean_flights
)
SELECT
    a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_pairs,
    CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
          AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1 THEN corr(a.x, b.x) END AS r
FROM cells a JOIN cells b USING (row_id)
GROUP BY 1, 2
