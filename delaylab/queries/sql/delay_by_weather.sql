-- The delay rate per pair of weather regimes.
SELECT
    origin_regime, dest_regime,
    count(*) AS n_flights,
    avg(is_delayed) AS delay_rate,
    avg(arr_delay) FILTER (is_delayed = 1) AS mean_late_minutes
FROM weather_regimes GROUP BY ALL
