-- Each valid request scored under every scenario.
WITH variants AS (
    SELECT request_id, scenario, codes, map_concat(numbers, MAP {
        'w_tmax': tmax, 'w_tmin': tmin, 'w_prcp': prcp, 'w_wspd': wspd,
        'dw_tmax': tmax, 'dw_tmin': tmin, 'dw_prcp': prcp, 'dw_wspd': wspd
    }) AS numbers
    FROM named_inputs JOIN scenario_profiles ON true
),
scored AS (
    SELECT
        request_id, scenario,
        1 / (1 + exp(-sum(t.weight * CASE t.term_kind
            WHEN 'intercept' THEN 1
            WHEN 'numeric' THEN (coalesce(numbers[t.input_name], t.fill_value) - t.center)
                / if(t.spread = 0, 1, t.spread)
            WHEN 'category' THEN coalesce(list_contains(t.categories, codes[t.input_name]), false)::INT
            ELSE 0 END))) AS probability
    FROM variants, model_terms t GROUP BY 1, 2
)
SELECT
    *,
    CASE WHEN probability >= 0.5 * 1.1::DOUBLE THEN 'high'
         WHEN probability >= 0.5 * 0.7::DOUBLE THEN 'moderate' ELSE 'lower' END AS risk_band,
    probability / nullif(max(probability) FILTER (scenario = 'Clear') OVER (PARTITION BY request_id), 0)
        AS ratio_to_clear
FROM scored
