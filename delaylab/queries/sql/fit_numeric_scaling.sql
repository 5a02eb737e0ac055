-- Median fill, then median and quartile range of the filled train values.
SELECT
    feature, count(*) - count(x) AS n_missing, fill_value,
    quantile_cont(filled, 0.5) AS center,
    if(quantile_cont(filled, 0.75) - quantile_cont(filled, 0.25) < 1e-12, 1,
       quantile_cont(filled, 0.75) - quantile_cont(filled, 0.25)) AS spread
FROM (
    SELECT
        feature, x,
        quantile_cont(x, 0.5) OVER (PARTITION BY feature) AS fill_value,
        coalesce(x, fill_value) AS filled
    FROM numeric_feature_values
    JOIN stratified_split USING (row_id)
    JOIN prune_correlated_features USING (feature)
    WHERE split = 'train' AND NOT dropped
)
WHERE fill_value IS NOT NULL
GROUP BY feature, fill_value
