-- The first home airport of each code exactly as listed.
SELECT iata_code, airport_id, airport_name, lat, lon
FROM placed_airports
WHERE iso_country = 'US' AND iata_code <> ''
QUALIFY airport_id = min(airport_id) OVER (PARTITION BY iata_code)
