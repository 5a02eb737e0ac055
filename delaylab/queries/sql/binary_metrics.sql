-- Confusion counts and ratios per model and holdout.
SELECT
    bundle_id, holdout, count(*) AS n,
    count(*) FILTER (probability >= 0.5 AND is_delayed = 1) AS tp,
    count(*) FILTER (probability >= 0.5 AND is_delayed = 0) AS fp,
    count(*) FILTER (is_delayed = 1) - tp AS fn,
    count(*) FILTER (is_delayed = 0) - fp AS tn,
    avg(is_delayed) AS delay_rate,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM judged_predictions GROUP BY 1, 2
