-- The weather that each scenario label stands for.
SELECT scenario, COLUMNS(* EXCLUDE scenario)::DOUBLE
FROM (VALUES
    ('Clear', 26, 14, 0, 10), ('Cloudy', 18, 12, 0, 18), ('Rain', 16, 11, 12, 22),
    ('Thunderstorm', 17, 13, 28, 35), ('Snow', -1, -7, 4, 25), ('Fog', 14, 12, 0.2, 6),
    ('Windy', 17, 9, 0, 40)
) profiles(scenario, tmax, tmin, prcp, wspd)
