-- Each scored request beside the current flight whose departure is nearest to it.
WITH candidates AS (
    SELECT p.* FROM parse_flight_fields p JOIN upsert_flight_corrections USING (row_id)
    WHERE p.dep_hour IS NOT NULL
)
SELECT
    request_id, probability, risk_band, c.row_id,
    round((c.dep_hour - f.dep_hour) * 3600)::INT AS gap_seconds,
    CASE WHEN c.row_id IS NULL THEN 'no_flight' WHEN cancelled <> 0 THEN 'cancelled'
         WHEN diverted <> 0 THEN 'diverted' WHEN arr_delay IS NULL THEN 'unknown'
         WHEN arr_delay > 15 THEN 'delayed' ELSE 'on_time' END AS outcome
FROM score_itineraries
JOIN itinerary_features f USING (request_id)
JOIN (SELECT DISTINCT request_id, flight_date FROM itineraries) USING (request_id)
LEFT JOIN candidates c
    ON c.fl_date = flight_date AND upper(c.origin) = f.origin AND upper(c.dest) = f.dest
    AND f.op_carrier IN ('UNK', upper(c.op_carrier))
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(gap_seconds), c.row_id) = 1
