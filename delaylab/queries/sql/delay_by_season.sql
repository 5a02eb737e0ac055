-- The delay rate per month and weekday.
SELECT "month", day_of_week, count(*) AS n_flights, avg(is_delayed) AS delay_rate, month_rate
FROM (SELECT *, avg(is_delayed) OVER (PARTITION BY "month") AS month_rate FROM clean_flights)
GROUP BY ALL
