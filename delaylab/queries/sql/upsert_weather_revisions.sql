-- The last-received reading of each station and day.
SELECT *, count(DISTINCT reading_id) OVER (PARTITION BY station_id, obs_date) > 1 AS is_revised
FROM finite_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date ORDER BY received_at DESC, reading_id DESC) = 1
