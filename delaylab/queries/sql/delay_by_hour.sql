-- The delay rate per departure hour.
SELECT
    floor(dep_hour)::INT AS dep_h,
    count(*) AS n_flights,
    avg(is_delayed) AS delay_rate,
    row_number() OVER (ORDER BY delay_rate DESC, dep_h) = 1 AS is_peak
FROM clean_flights GROUP BY 1
