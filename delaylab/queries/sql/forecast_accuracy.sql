-- Forecasts against observations per days of lead and field.
SELECT
    lead_days, field, count(*) AS n_pairs, avg(forecast) AS mean_forecast,
    avg(observed) AS mean_observed, avg(abs(forecast - observed)) AS mean_abs_error
FROM (
    SELECT
        (forecast_date - fetched_at::DATE)::INT AS lead_days,
        unnest(['tmax', 'tmin', 'prcp', 'wspd']) AS field,
        unnest([f.tmax, f.tmin, f.prcp, f.wspd]) AS forecast,
        unnest([r.tmax, r.tmin, r.prcp, r.wspd]) AS observed
    FROM parse_forecasts f
    JOIN build_airport_lookup ON code = airport
    JOIN nearest_station n USING (airport_id)
    JOIN first_readings r ON r.station_id = n.station_id AND obs_date = forecast_date
)
WHERE lead_days BETWEEN 0 AND 7 AND observed IS NOT NULL
GROUP BY 1, 2
