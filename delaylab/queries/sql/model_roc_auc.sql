-- ROC AUC from the mean rank of the delayed flights.
SELECT
    bundle_id, holdout, count(*) AS n, sum(is_delayed)::BIGINT AS n_delayed,
    (avg(mid_rank) FILTER (is_delayed = 1) - (n_delayed + 1) / 2) / nullif(n - n_delayed, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM judged_predictions
    WINDOW rising AS (PARTITION BY bundle_id, holdout ORDER BY probability)
)
GROUP BY 1, 2
