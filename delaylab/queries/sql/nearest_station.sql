-- The closest station of each airport, by trying all of them.
SELECT
    airport_id, station_id,
    2 * 6371 * 0.621371::DOUBLE * asin(sqrt(least(1,
        pow(sin(radians(s.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2))))
    AS miles
FROM placed_airports a, stations s
WHERE a.lat + a.lon IS NOT NULL AND s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY miles, station_id) = 1
