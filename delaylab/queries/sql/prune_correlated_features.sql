-- The strongest correlation of each feature with an earlier one, on train rows.
WITH cells AS (
    SELECT * FROM numeric_feature_values JOIN stratified_split USING (row_id) WHERE split = 'train'
),
pairs AS (
    SELECT
        a.feature,
        CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
              AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1 THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a."position" > b."position"
    GROUP BY a.feature, b.feature
)
SELECT feature, "position", max(abs(r)) AS max_abs_r, coalesce(max_abs_r > 0.9, false) AS dropped
FROM feature_availability LEFT JOIN pairs USING (feature)
WHERE kind = 'numeric' AND is_used
GROUP BY 1, 2
