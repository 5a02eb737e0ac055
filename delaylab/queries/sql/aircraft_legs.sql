-- The legs of known aircraft, each with the label of the leg before it that day.
SELECT *, lag(is_delayed) OVER (PARTITION BY tail_num, fl_date ORDER BY dep_hour) AS was_delayed
FROM (
    SELECT * FROM clean_flights JOIN flight_identities USING (row_id)
    WHERE tail_num IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tail_num, fl_date, dep_hour)
)
