-- The cache after a run on what had landed by 2024-06-13 and a run on everything.
SELECT
    leg, airport, fl_date, k.station_id, tmax, tmin, prcp, wspd,
    if(greatest(first_needed_at, received_at) < TIMESTAMP '2024-06-13', 1, 2) AS filled_in_run
FROM (
    SELECT leg, airport, e.fl_date, station_id, min(landed_at) AS first_needed_at
    FROM flight_ends e JOIN flights USING (row_id)
    GROUP BY ALL
) k
JOIN finite_readings r ON r.station_id = k.station_id AND obs_date = fl_date
QUALIFY row_number() OVER (
    PARTITION BY leg, airport, fl_date ORDER BY filled_in_run, reading_id) = 1
