-- The chosen scenarios of far requests as numbers.
SELECT
    request_id,
    o.tmax AS w_tmax, o.tmin AS w_tmin, o.prcp AS w_prcp, o.wspd AS w_wspd,
    d.tmax AS dw_tmax, d.tmin AS dw_tmin, d.prcp AS dw_prcp, d.wspd AS dw_wspd
FROM (
    SELECT request_id, coalesce(o.scenario, 'Clear') AS at_origin, coalesce(d.scenario, 'Clear') AS at_dest
    FROM distinct_requests
    LEFT JOIN scenario_profiles o ON o.scenario = departure_scenario
    LEFT JOIN scenario_profiles d ON d.scenario = destination_scenario
    WHERE weather_mode = 'scenario' AND has_scenarios
)
JOIN scenario_profiles o ON o.scenario = at_origin
JOIN scenario_profiles d ON d.scenario = at_dest
