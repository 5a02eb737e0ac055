-- The last-landed version of each flight.
SELECT
    p.fl_date, p.op_carrier, flight_number, p.origin, row_id, p.arr_delay, c.is_delayed,
    count(*) OVER flight AS n_versions
FROM parse_flight_fields p JOIN flight_identities USING (row_id) LEFT JOIN clean_flights c USING (row_id)
WHERE p.fl_date IS NOT NULL AND flight_number IS NOT NULL
  AND p.op_carrier NOT IN ('nan', '') AND p.origin NOT IN ('nan', '')
WINDOW flight AS (PARTITION BY p.fl_date, p.op_carrier, flight_number, p.origin)
QUALIFY row_number() OVER (flight ORDER BY landed_at DESC, row_id DESC) = 1
