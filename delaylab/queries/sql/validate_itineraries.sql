-- The errors of each request.
SELECT *, len(errors) = 0 AS is_valid
FROM (
    SELECT
        request_id, lead_days, weather_mode,
        [name FOR name IN [
            if(lead_days BETWEEN 0 AND 365, NULL, 'date_out_of_range'),
            if('' IN (origin, dest), 'airport_missing', NULL),
            if(origin = dest, 'same_airport', NULL),
            if(distance IS NULL, 'no_distance', NULL),
            if(weather_mode = 'scenario' AND NOT has_scenarios, 'scenario_missing', NULL),
            if(regexp_full_match(dep_time, '\d\d(:[0-5]\d){1,2}') AND dep_time < '24', NULL, 'bad_time')
        ] IF name IS NOT NULL] AS errors
    FROM measured_requests
)
