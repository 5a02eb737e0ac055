-- The slot of each code in the train rows.
SELECT
    *,
    if(is_infrequent, 49,
       row_number() OVER (PARTITION BY feature, is_infrequent ORDER BY category) - 1)::INT AS slot
FROM (
    SELECT
        feature, category, count(*) AS n_rows,
        count(*) OVER (PARTITION BY feature) > 50
            AND row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category DESC) > 49
            AS is_infrequent
    FROM categorical_feature_values JOIN stratified_split USING (row_id)
    WHERE split = 'train'
    GROUP BY 1, 2
)
