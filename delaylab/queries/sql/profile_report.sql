-- The figures of the profile in long form.
SELECT 'target' AS section, 'all' AS item, unnest(['n_flights', 'delay_rate']) AS stat,
    unnest([count(*), avg(is_delayed)]) AS "value"
FROM clean_flights
UNION ALL
SELECT 'summary', feature,
    unnest(['n_values', 'mean', 'std', 'min_value', 'q25', 'q50', 'q75', 'max_value']),
    unnest([n_values, mean, std, min_value, q25, q50, q75, max_value])
FROM describe_features
UNION ALL
SELECT 'hour', printf('%02d', dep_h), 'delay_rate', delay_rate FROM delay_by_hour
UNION ALL
SELECT 'peak', printf('%02d', dep_h), 'delay_rate', delay_rate FROM delay_by_hour WHERE is_peak
UNION ALL
SELECT 'carrier', op_carrier, unnest(['n_flights', 'delay_rate']), unnest([n_flights, delay_rate])
FROM delay_by_carrier
UNION ALL
SELECT 'outliers', feature, unnest(['n_outliers', 'n_values', 'fraction']),
    unnest([n_outliers, n_values, fraction])
FROM iqr_outliers
UNION ALL
SELECT 'correlation', feature_a, feature_b, r FROM correlation_matrix
