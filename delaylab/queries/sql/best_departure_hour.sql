-- Each valid request scored at every whole hour; the lowest and highest score.
WITH variants AS (
    SELECT request_id, h::INT AS h, codes, map_concat(numbers, MAP {
        'dep_hour': h, 'dep_hour_sin': sin(2 * pi() * h / 24), 'dep_hour_cos': cos(2 * pi() * h / 24)
    }) AS numbers
    FROM named_inputs, range(24) hours(h)
),
scored AS (
    SELECT
        request_id, h,
        1 / (1 + exp(-sum(t.weight * CASE t.term_kind
            WHEN 'intercept' THEN 1
            WHEN 'numeric' THEN (coalesce(numbers[t.input_name], t.fill_value) - t.center)
                / if(t.spread = 0, 1, t.spread)
            WHEN 'category' THEN coalesce(list_contains(t.categories, codes[t.input_name]), false)::INT
            ELSE 0 END ORDER BY term_id))) AS p
    FROM variants, model_terms t GROUP BY 1, 2
)
SELECT
    request_id, probability,
    first(h ORDER BY p, h) AS best_hour, min(p) AS best_probability,
    first(h ORDER BY p DESC, h) AS worst_hour, max(p) AS worst_probability
FROM scored JOIN score_itineraries USING (request_id)
GROUP BY 1, 2
