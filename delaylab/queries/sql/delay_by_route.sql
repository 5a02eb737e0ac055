-- Delay rate and minutes per route and carrier.
SELECT
    origin, dest, op_carrier,
    count(*) AS n_flights,
    avg(is_delayed) AS delay_rate,
    quantile_cont(arr_delay, 0.5) AS median_delay,
    quantile_cont(arr_delay, 0.9) AS p90_delay,
    route_rate
FROM (SELECT *, avg(is_delayed) OVER (PARTITION BY origin, dest) AS route_rate FROM clean_flights)
GROUP BY ALL
