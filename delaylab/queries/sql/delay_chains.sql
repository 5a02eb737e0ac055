-- Runs of delayed legs. A delayed leg that follows no delayed one starts a run.
SELECT
    first(row_id ORDER BY dep_hour) AS first_row_id,
    tail_num, fl_date,
    first(origin ORDER BY dep_hour) AS first_origin,
    last(dest ORDER BY dep_hour) AS last_dest,
    count(*) AS n_legs,
    sum(arr_delay) AS total_minutes
FROM (
    SELECT *, count(*) FILTER (was_delayed IS DISTINCT FROM 1)
        OVER (PARTITION BY tail_num, fl_date ORDER BY dep_hour) AS run
    FROM aircraft_legs WHERE is_delayed = 1
)
GROUP BY tail_num, fl_date, run
