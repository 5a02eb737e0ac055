-- Clean flights numbered from 1 within their class, in the order of drawing.
SELECT
    row_id, is_delayed,
    row_number() OVER (PARTITION BY is_delayed ORDER BY md5('42:' || row_id), row_id) AS place
FROM clean_flights
