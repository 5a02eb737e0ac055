-- Flights per class.
SELECT is_delayed, count(*) AS n_flights, count(*) / sum(count(*)) OVER () AS "share"
FROM clean_flights GROUP BY 1
