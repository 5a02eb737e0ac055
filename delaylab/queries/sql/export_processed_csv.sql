-- The processed columns that are handed over.
SELECT row_id, dep_hour, "month", day_of_week, distance, op_carrier, is_delayed, w_tmax, w_prcp
FROM build_processed_flights
