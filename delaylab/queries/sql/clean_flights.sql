-- The operated, readable flights with their time features.
SELECT
    row_id, fl_date, op_carrier, origin, dest, arr_delay, distance, is_delayed, dep_hour,
    sin(2 * pi() * dep_hour / 24) AS dep_hour_sin,
    cos(2 * pi() * dep_hour / 24) AS dep_hour_cos,
    month(fl_date)::INT AS "month",
    (isodow(fl_date) - 1)::INT AS day_of_week
FROM parse_flight_fields
WHERE cancelled = 0 AND diverted = 0
  AND arr_delay IS NOT NULL AND fl_date IS NOT NULL AND dep_hour IS NOT NULL
