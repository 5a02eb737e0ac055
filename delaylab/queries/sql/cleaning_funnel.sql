-- Raw rows per delivery and first cleaning rule that applies.
SELECT
    source_file,
    CASE WHEN p.cancelled <> 0 THEN 'cancelled' WHEN p.diverted <> 0 THEN 'diverted'
         WHEN p.arr_delay IS NULL THEN 'no_delay' WHEN p.fl_date IS NULL THEN 'bad_date'
         WHEN p.dep_hour IS NULL THEN 'bad_time' ELSE 'kept' END AS outcome,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS "share"
FROM parse_flight_fields p JOIN flights USING (row_id)
GROUP BY 1, 2
