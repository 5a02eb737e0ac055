-- Counts and ratios of every holdout at every threshold.
SELECT
    bundle_id, holdout, pct::INT AS threshold_pct,
    count(*) FILTER (probability >= pct / 100 AND is_delayed = 1) AS tp,
    count(*) FILTER (probability >= pct / 100 AND is_delayed = 0) AS fp,
    count(*) FILTER (is_delayed = 1) - tp AS fn,
    count(*) FILTER (is_delayed = 0) - fp AS tn,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM judged_predictions, range(20, 71) thresholds(pct)
GROUP BY 1, 2, 3
