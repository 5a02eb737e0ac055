-- The newest forecasts that each near-term request could see.
WITH fetches AS (
    SELECT * FROM parse_forecasts
    WHERE airport <> ''
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY airport, forecast_date, fetched_at)
)
SELECT
    request_id, o.forecast_id AS origin_forecast_id, d.forecast_id AS dest_forecast_id,
    o.tmax AS w_tmax, o.tmin AS w_tmin, o.prcp AS w_prcp, o.wspd AS w_wspd,
    d.tmax AS dw_tmax, d.tmin AS dw_tmin, d.prcp AS dw_prcp, d.wspd AS dw_wspd
FROM distinct_requests
ASOF LEFT JOIN fetches o
    ON o.airport = origin AND o.forecast_date = flight_date AND requested_at >= o.fetched_at
ASOF LEFT JOIN fetches d
    ON d.airport = dest AND d.forecast_date = flight_date AND requested_at >= d.fetched_at
WHERE weather_mode = 'forecast'
