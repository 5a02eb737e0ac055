-- The best validation threshold of each model and its test figures.
WITH chosen AS (
    SELECT
        bundle_id,
        coalesce(first(threshold_pct ORDER BY f1 DESC, threshold_pct)
            FILTER (holdout = 'validation' AND f1 > 0), 50) AS threshold_pct,
        coalesce(max(f1) FILTER (holdout = 'validation'), 0) AS validation_f1,
        coalesce(max(f1) FILTER (holdout = 'test' AND threshold_pct = 50), 0) AS default_f1
    FROM metrics_per_threshold GROUP BY 1
)
SELECT
    bundle_id, threshold_pct / 100 AS threshold, validation_f1,
    coalesce(tp + fp + fn + tn, 0) AS n_test,
    coalesce(accuracy, 0) AS accuracy, coalesce("precision", 0) AS "precision",
    coalesce(recall, 0) AS recall, coalesce(f1, 0) AS f1, default_f1
FROM chosen
LEFT JOIN (FROM metrics_per_threshold WHERE holdout = 'test') USING (bundle_id, threshold_pct)
