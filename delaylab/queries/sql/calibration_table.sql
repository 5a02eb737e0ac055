-- Predicted against observed rates and minutes per probability bin.
SELECT
    bundle_id,
    least(9, greatest(0, floor(10 * probability)))::INT AS bin,
    count(*) AS n,
    avg(probability) AS mean_probability,
    avg(is_delayed) AS delay_rate,
    avg(arr_delay) FILTER (is_delayed = 1) AS mean_actual_minutes,
    avg(expected_minutes) FILTER (is_delayed = 1) AS mean_expected_minutes
FROM judged_predictions JOIN risk_bands USING (prediction_id)
WHERE holdout = 'test'
GROUP BY 1, 2
