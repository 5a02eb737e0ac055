-- Each code of each clean flight.
SELECT
    row_id,
    unnest([15, 16, 17]) AS "position",
    unnest(['op_carrier', 'origin', 'dest']) AS feature,
    unnest([op_carrier, origin, dest]) AS category
FROM clean_flights
