-- Requests with the great-circle miles of their route.
SELECT
    r.*,
    CASE WHEN origin <> dest AND o.lat + o.lon + d.lat + d.lon IS NOT NULL
    THEN 2 * 6371 * 0.621371::DOUBLE * asin(sqrt(least(1,
        pow(sin(radians(d.lat - o.lat) / 2), 2)
        + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))))
    END AS distance
FROM distinct_requests r
LEFT JOIN build_airport_lookup o ON o.code = origin
LEFT JOIN build_airport_lookup d ON d.code = dest
