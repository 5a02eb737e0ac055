-- The airport codes in use that have no place.
SELECT
    source, code,
    CASE WHEN code = '' THEN 'blank'
         WHEN code IN (SELECT code FROM build_airport_lookup) THEN 'no_coordinates'
         WHEN code IN (SELECT code FROM placed_airports) THEN 'foreign' ELSE 'unknown' END AS reason,
    count(*) AS n_uses
FROM (
    SELECT 'flights' AS source, upper(unnest([origin, dest])) AS code FROM clean_flights
    UNION ALL
    SELECT 'itineraries', unnest([origin, dest]) FROM distinct_requests
)
WHERE code NOT IN (SELECT code FROM build_airport_lookup WHERE lat + lon IS NOT NULL)
GROUP BY source, code
