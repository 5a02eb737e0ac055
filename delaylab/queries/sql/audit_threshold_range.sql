-- The best validation threshold of each model in two ranges and among all its scores.
WITH validated AS (SELECT DISTINCT bundle_id, probability FROM judged_predictions WHERE holdout = 'validation'),
tried AS (
    SELECT bundle_id, 'all' AS search, probability AS threshold FROM validated
    UNION SELECT bundle_id, 'default', step / 100 FROM validated, range(20, 71) steps(step)
    UNION SELECT bundle_id, 'wide', step / 200 FROM validated, range(1, 200) steps(step)
),
judged AS (
    SELECT
        bundle_id, threshold, holdout,
        count(*) FILTER (probability >= threshold AND is_delayed = 1) AS tp,
        count(*) FILTER (probability >= threshold) AS flagged,
        count(*) FILTER (is_delayed = 1) AS delayed,
        coalesce(2 * tp / nullif(flagged + delayed, 0), 0) AS f1
    FROM (SELECT bundle_id, threshold FROM tried UNION SELECT bundle_id, 0.5 FROM tried)
    JOIN judged_predictions USING (bundle_id)
    GROUP BY 1, 2, 3
),
chosen AS (
    SELECT
        bundle_id, search, count(*) AS n_tried,
        coalesce(first(threshold ORDER BY f1 DESC, threshold) FILTER (f1 > 0), 0.5) AS threshold,
        max(f1) AS validation_f1
    FROM tried JOIN judged USING (bundle_id, threshold)
    WHERE holdout = 'validation' GROUP BY 1, 2
)
SELECT
    chosen.*,
    coalesce(tp / nullif(flagged, 0), 0) AS test_precision,
    coalesce(tp / nullif(delayed, 0), 0) AS test_recall,
    coalesce(f1, 0) AS test_f1
FROM chosen LEFT JOIN (FROM judged WHERE holdout = 'test') USING (bundle_id, threshold)
