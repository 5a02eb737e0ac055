-- Each usable prediction once, with its clean flight.
SELECT * FROM (SELECT DISTINCT * FROM predictions WHERE isfinite(probability))
JOIN clean_flights USING (row_id)
