-- Summary statistics of the key numeric features.
SELECT
    feature, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM numeric_feature_values
WHERE feature IN ('dep_hour', 'month', 'day_of_week', 'distance', 'w_tmax', 'w_prcp', 'w_wspd')
GROUP BY 1
