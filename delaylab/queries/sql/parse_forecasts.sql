-- The usable forecast answers, with defaults for absent fields.
WITH texts AS (
    SELECT
        forecast_id, forecast_date, fetched_at, iata_code AS t_airport,
        answer ->> '$.daily.temperature_2m_max[0]' AS t_n_tmax,
        answer ->> '$.daily.temperature_2m_min[0]' AS t_n_tmin,
        answer ->> '$.daily.precipitation_sum[0]' AS t_n_prcp,
        answer ->> '$.daily.wind_speed_10m_max[0]' AS t_n_wspd
    FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS answer FROM forecasts)
),
tidy AS (
    SELECT forecast_id, forecast_date, fetched_at,
        regexp_replace(COLUMNS('^t_'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM texts
),
numbers AS (
    SELECT forecast_id, forecast_date, fetched_at, t_airport,
        CASE WHEN regexp_full_match(COLUMNS('^t_n_'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(COLUMNS('^t_n_') AS DOUBLE))
             THEN try_cast(COLUMNS('^t_n_') AS DOUBLE) END
    FROM tidy
)
SELECT
    forecast_id, upper(t_airport) AS airport, forecast_date, fetched_at,
    t_n_tmax AS tmax, coalesce(t_n_tmin, t_n_tmax - 8) AS tmin,
    coalesce(t_n_prcp, 0) AS prcp, coalesce(t_n_wspd, 15) AS wspd
FROM numbers
WHERE t_n_tmax IS NOT NULL
