-- The processed table of current flights and readings, built from scratch as each of three runs
-- saw them, with the last run that differs from the one before.
WITH runs(run, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-06-13'), (2, TIMESTAMP '2024-07-13'), (3, TIMESTAMP 'infinity')
),
winners AS (
    SELECT run, row_id
    FROM parse_flight_fields p JOIN flight_identities USING (row_id) JOIN runs ON landed_at < cutoff
    WHERE p.fl_date IS NOT NULL AND flight_number IS NOT NULL
      AND p.op_carrier NOT IN ('nan', '') AND p.origin NOT IN ('nan', '')
    QUALIFY row_number() OVER (
        PARTITION BY run, p.fl_date, p.op_carrier, flight_number, p.origin
        ORDER BY landed_at DESC, row_id DESC) = 1
),
newest AS (
    SELECT run, station_id, obs_date, tmax, tmin, prcp, wspd
    FROM finite_readings JOIN runs ON received_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY run, station_id, obs_date ORDER BY received_at DESC, reading_id DESC) = 1
),
at_airports AS (
    FROM newest JOIN (SELECT DISTINCT airport, station_id FROM flight_ends) USING (station_id)
),
built AS (
    SELECT
        w.run, f.* REPLACE (
            o.tmax AS w_tmax, o.tmin AS w_tmin, o.prcp AS w_prcp, o.wspd AS w_wspd,
            d.tmax AS dw_tmax, d.tmin AS dw_tmin, d.prcp AS dw_prcp, d.wspd AS dw_wspd),
        [o.tmax, o.tmin, o.prcp, o.wspd, d.tmax, d.tmin, d.prcp, d.wspd] AS weather
    FROM build_processed_flights f JOIN winners w USING (row_id)
    LEFT JOIN at_airports o ON o.run = w.run AND o.airport = f.origin AND o.obs_date = f.fl_date
    LEFT JOIN at_airports d ON d.run = w.run AND d.airport = f.dest AND d.obs_date = f.fl_date
),
changes AS (
    SELECT row_id, run FROM built
    QUALIFY weather IS DISTINCT FROM lag(weather) OVER (PARTITION BY row_id ORDER BY run)
)
SELECT built.* EXCLUDE (run, weather), changed_in_run
FROM built JOIN (SELECT row_id, max(run) AS changed_in_run FROM changes GROUP BY 1) USING (row_id)
WHERE run = 3
