-- The twelve busiest carriers by delay rate.
SELECT
    *,
    row_number() OVER (ORDER BY delay_rate DESC, op_carrier)::INT AS rate_rank,
    max(delay_rate) OVER () - min(delay_rate) OVER () AS spread
FROM (
    SELECT op_carrier, count(*) AS n_flights, avg(is_delayed) AS delay_rate
    FROM clean_flights GROUP BY 1 ORDER BY n_flights DESC, op_carrier LIMIT 12
)
