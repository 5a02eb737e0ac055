-- The model inputs of the valid requests.
SELECT
    request_id,
    hour(clock) + minute(clock) / 60 + second(clock) / 3600 AS dep_hour,
    month(flight_date)::INT AS "month",
    (isodow(flight_date) - 1)::INT AS day_of_week,
    distance,
    sin(2 * pi() * dep_hour / 24) AS dep_hour_sin,
    cos(2 * pi() * dep_hour / 24) AS dep_hour_cos,
    w_tmax, w_tmin, w_prcp, w_wspd, dw_tmax, dw_tmin, dw_prcp, dw_wspd,
    if(carrier = '', 'UNK', carrier) AS op_carrier, origin, dest
FROM (SELECT *, try_cast(dep_time AS TIME) AS clock FROM measured_requests)
JOIN validate_itineraries USING (request_id)
JOIN (FROM forecast_weather UNION ALL BY NAME FROM scenario_weather) USING (request_id)
WHERE is_valid
