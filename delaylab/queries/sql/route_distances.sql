-- Great-circle against reported miles per route.
SELECT
    origin, dest, n_flights,
    CASE WHEN o.code <> d.code AND o.lat + o.lon + d.lat + d.lon IS NOT NULL
    THEN 2 * 6371 * 0.621371::DOUBLE * asin(sqrt(least(1,
        pow(sin(radians(d.lat - o.lat) / 2), 2)
        + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))))
    END AS miles,
    reported_miles,
    reported_miles / nullif(miles, 0) AS ratio
FROM (
    SELECT origin, dest, count(*) AS n_flights, avg(distance) AS reported_miles
    FROM clean_flights GROUP BY ALL
)
LEFT JOIN build_airport_lookup o ON o.code = upper(origin)
LEFT JOIN build_airport_lookup d ON d.code = upper(dest)
