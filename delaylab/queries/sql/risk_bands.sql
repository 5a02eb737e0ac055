-- Band, advice, minutes and texts of each prediction.
SELECT
    prediction_id,
    coalesce(b.threshold, 0.5) AS threshold,
    CASE WHEN probability >= coalesce(b.threshold, 0.5) * 1.1::DOUBLE THEN 'high'
         WHEN probability >= coalesce(b.threshold, 0.5) * 0.7::DOUBLE THEN 'moderate' ELSE 'lower' END AS risk_band,
    CASE WHEN probability >= 0.55 THEN 'elevated'
         WHEN probability >= 0.35 THEN 'moderate' ELSE 'low' END AS advice,
    CASE WHEN probability > 0.02
         THEN least(240, greatest(16, 15 + 95 * pow(least(probability, 1), 1.15))) END AS expected_minutes,
    (100 * probability)::VARCHAR::DECIMAL(18, 1) || '%' AS percent_text,
    printf('~%.0f min', expected_minutes) AS minutes_text
FROM (SELECT DISTINCT * FROM predictions WHERE isfinite(probability))
LEFT JOIN resolve_model_bundles b USING (bundle_id)
