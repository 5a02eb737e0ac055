-- The first six rules that apply to each valid request.
SELECT
    request_id,
    [name FOR name IN [
        if(dep_hour >= 17 OR dep_hour <= 6, 'peak_or_overnight', NULL),
        if(distance > 1500, 'long_route', NULL),
        if(distance < 250, 'short_route', NULL),
        if(chose AND departure_scenario IN ('Thunderstorm', 'Snow', 'Rain'), 'adverse_departure', NULL),
        if(chose AND destination_scenario IN ('Thunderstorm', 'Snow', 'Rain'), 'adverse_destination', NULL),
        if(chose AND 'Fog' IN (departure_scenario, destination_scenario), 'fog', NULL),
        if(op_carrier <> 'UNK', 'carrier', NULL),
        'route',
        if("month" IN (6, 7, 8, 12), 'busy_season', NULL)
    ] IF name IS NOT NULL][:6] AS factors
FROM itinerary_features
JOIN (SELECT *, weather_mode = 'scenario' AS chose FROM distinct_requests) USING (request_id)
