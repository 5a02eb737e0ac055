-- Days and flights with weather per leg and airport.
SELECT
    leg, airport, e.station_id,
    count(*) AS n_flights,
    count(DISTINCT fl_date) AS n_days,
    count(DISTINCT fl_date) FILTER (c.station_id IS NOT NULL) AS n_days_found,
    count(c.station_id) AS n_flights_found,
    CASE WHEN airport_id IS NULL THEN 'no_airport' WHEN e.station_id IS NULL THEN 'no_station'
         WHEN n_days_found = 0 THEN 'no_readings' WHEN n_days_found < n_days THEN 'gaps'
         ELSE 'complete' END AS status
FROM flight_ends e LEFT JOIN build_weather_cache c USING (leg, airport, fl_date)
GROUP BY leg, airport, e.station_id, airport_id
