-- The monthly quality of the saved linear model on all processed flights.
WITH inputs AS (
    SELECT
        row_id, fl_date, is_delayed,
        MAP {
            'dep_hour': dep_hour, 'month': "month", 'day_of_week': day_of_week,
            'distance': distance, 'dep_hour_sin': dep_hour_sin, 'dep_hour_cos': dep_hour_cos,
            'w_tmax': w_tmax, 'w_tmin': w_tmin, 'w_prcp': w_prcp, 'w_wspd': w_wspd,
            'dw_tmax': dw_tmax, 'dw_tmin': dw_tmin, 'dw_prcp': dw_prcp, 'dw_wspd': dw_wspd
        } AS numbers,
        MAP {'op_carrier': upper(op_carrier), 'origin': upper(origin), 'dest': upper(dest)} AS codes
    FROM build_processed_flights
),
scored AS (
    SELECT
        row_id, fl_date, is_delayed,
        1 / (1 + exp(-sum(t.weight * CASE t.term_kind
            WHEN 'intercept' THEN 1
            WHEN 'numeric' THEN (coalesce(numbers[t.input_name], t.fill_value) - t.center)
                / if(t.spread = 0, 1, t.spread)
            WHEN 'category' THEN coalesce(list_contains(t.categories, codes[t.input_name]), false)::INT
            ELSE 0 END))) AS probability,
        count(DISTINCT t.input_name)
            FILTER (t.term_kind = 'category' AND list_contains(t.categories, codes[t.input_name])) AS n_seen
    FROM inputs, model_terms t GROUP BY 1, 2, 3
),
months AS (
    SELECT
        year(fl_date)::INT AS "year", month(fl_date)::INT AS "month",
        count(*) AS n_flights, count(*) FILTER (n_seen < 3) AS n_unseen,
        avg(probability) AS mean_probability, avg(is_delayed) AS delay_rate,
        count(*) FILTER (probability >= 0.5 AND is_delayed = 1) AS tp,
        count(*) FILTER (probability >= 0.5 AND is_delayed = 0) AS fp,
        count(*) FILTER (is_delayed = 1) - tp AS fn,
        count(*) FILTER (is_delayed = 0) - fp AS tn
    FROM scored GROUP BY 1, 2
)
SELECT
    * EXCLUDE (tp, fp, fn, tn),
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM months
