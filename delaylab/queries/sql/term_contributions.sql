-- Weight times value for every pair of valid request and model term.
SELECT
    request_id, term_id, term_name, term_kind,
    t.weight * CASE t.term_kind
        WHEN 'intercept' THEN 1
        WHEN 'numeric' THEN (coalesce(numbers[t.input_name], t.fill_value) - t.center)
            / if(t.spread = 0, 1, t.spread)
        WHEN 'category' THEN coalesce(list_contains(t.categories, codes[t.input_name]), false)::INT
        ELSE 0 END AS contribution
FROM named_inputs, model_terms t
