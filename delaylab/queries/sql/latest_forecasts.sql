-- The newest usable forecast per airport and day.
SELECT airport, forecast_date, forecast_id, fetched_at, tmax, tmin, prcp, wspd
FROM parse_forecasts
QUALIFY row_number() OVER (
    PARTITION BY airport, forecast_date ORDER BY fetched_at DESC, forecast_id DESC) = 1
