-- The first home airport of each tidied code.
SELECT code, airport_id, airport_name, lat, lon
FROM placed_airports
WHERE iso_country = 'US' AND code <> ''
QUALIFY airport_id = min(airport_id) OVER (PARTITION BY code)
