-- Probability, bands and reasons of each valid request.
SELECT
    request_id, probability,
    CASE WHEN probability >= 0.5 * 1.1::DOUBLE THEN 'high'
         WHEN probability >= 0.5 * 0.7::DOUBLE THEN 'moderate' ELSE 'lower' END AS risk_band,
    CASE WHEN probability >= 0.55 THEN 'elevated'
         WHEN probability >= 0.35 THEN 'moderate' ELSE 'low' END AS advice,
    CASE WHEN probability > 0.02
         THEN least(240, greatest(16, 15 + 95 * pow(least(probability, 1), 1.15))) END AS expected_minutes,
    coalesce(names, []) AS reasons
FROM (SELECT request_id, 1 / (1 + exp(-sum(contribution))) AS probability FROM term_contributions GROUP BY 1)
LEFT JOIN (
    SELECT request_id, list(term_name ORDER BY contribution_rank) AS names
    FROM linear_contributions GROUP BY 1
) USING (request_id)
