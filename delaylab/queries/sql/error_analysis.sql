-- Test confusion per carrier, hour and origin weather.
SELECT
    bundle_id, dimension, segment, count(*) AS n,
    count(*) FILTER (probability >= 0.5 AND is_delayed = 1) AS tp,
    count(*) FILTER (probability >= 0.5 AND is_delayed = 0) AS fp,
    count(*) FILTER (is_delayed = 1) - tp AS fn,
    count(*) FILTER (is_delayed = 0) - fp AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT
        p.*,
        unnest(['carrier', 'hour', 'weather']) AS dimension,
        unnest([p.op_carrier, printf('%02d', floor(p.dep_hour)::INT), origin_regime]) AS segment
    FROM judged_predictions p JOIN weather_regimes USING (row_id)
    WHERE holdout = 'test'
)
GROUP BY 1, 2, 3
