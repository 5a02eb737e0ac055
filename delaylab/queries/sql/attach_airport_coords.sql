-- Clean flights with the coordinates of both airports.
SELECT
    row_id, origin, dest,
    o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
FROM clean_flights
LEFT JOIN feed_airports o ON o.iata_code = origin
LEFT JOIN feed_airports d ON d.iata_code = dest
