-- Every raw flight row with its cells read as dates, codes and numbers.
WITH cells AS (
    SELECT row_id, CASE WHEN COLUMNS(* EXCLUDE row_id) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
        THEN regexp_replace(COLUMNS(* EXCLUDE row_id), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') END
    FROM (
        SELECT row_id, fl_date, op_carrier, origin, dest, crs_dep_time AS n_time, arr_delay AS n_delay,
            cancelled AS n_cancelled, diverted AS n_diverted, distance AS n_distance
        FROM flights
    )
),
numbers AS (
    SELECT
        row_id, op_carrier, origin, dest,
        regexp_extract(fl_date, '^[^ T]*') AS day_text,
        CASE WHEN regexp_full_match(COLUMNS('^n_'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(COLUMNS('^n_') AS DOUBLE))
             THEN try_cast(COLUMNS('^n_') AS DOUBLE) END
    FROM cells
)
SELECT
    row_id,
    CASE WHEN day_text LIKE '%0000%' THEN NULL
         WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN try_strptime(day_text, '%Y-%m-%d')
         WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day_text, '%m/%d/%Y')
    END::DATE AS fl_date,
    coalesce(op_carrier, 'nan') AS op_carrier,
    coalesce(origin, 'nan') AS origin,
    coalesce(dest, 'nan') AS dest,
    CASE WHEN trunc(n_time) BETWEEN 0 AND 2359 AND trunc(n_time) % 100 < 60
         THEN trunc(n_time / 100) + trunc(n_time) % 100 / 60 END AS dep_hour,
    n_delay AS arr_delay,
    n_distance AS distance,
    coalesce(n_cancelled, 0) AS cancelled,
    coalesce(n_diverted, 0) AS diverted,
    coalesce(n_delay > 15, false)::INT AS is_delayed
FROM numbers
