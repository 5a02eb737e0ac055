-- The first reading of each station and day.
SELECT * FROM finite_readings
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY reading_id) = 1
