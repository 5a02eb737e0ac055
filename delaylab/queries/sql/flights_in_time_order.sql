-- Every raw row numbered by date, then read order.
SELECT row_id, fl_date, row_number() OVER (ORDER BY fl_date NULLS LAST, row_id) AS "position"
FROM parse_flight_fields
