-- The delay rate per origin and day.
SELECT
    origin, fl_date,
    count(*) AS n_flights,
    sum(is_delayed)::BIGINT AS n_delayed,
    avg(is_delayed) AS delay_rate,
    max(arr_delay) AS max_arr_delay
FROM clean_flights GROUP BY ALL
