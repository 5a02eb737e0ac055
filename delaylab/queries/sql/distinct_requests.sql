-- Each request once, with tidied codes and its days of lead.
SELECT DISTINCT
    request_id, requested_at, flight_date, dep_time, departure_scenario, destination_scenario,
    upper(regexp_replace(
        coalesce(COLUMNS('^(origin|dest|carrier)$'), ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')),
    (flight_date - requested_at::DATE)::INT AS lead_days,
    if(lead_days BETWEEN 0 AND 7, 'forecast', 'scenario') AS weather_mode,
    NOT regexp_full_match(coalesce(departure_scenario, ''), '[\pZ\t-\r\x{85}]*')
        AND NOT regexp_full_match(coalesce(destination_scenario, ''), '[\pZ\t-\r\x{85}]*') AS has_scenarios
FROM itineraries
