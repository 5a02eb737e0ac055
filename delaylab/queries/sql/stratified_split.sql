-- Test, validation and other train rows.
WITH sizes AS (
    SELECT
        (n + 4) // 5 AS t,
        (2 * t * d + n) // (2 * n) AS t_delayed,
        (3 * (n - t) + 19) // 20 AS v,
        coalesce((2 * v * (d - t_delayed) + n - t) // nullif(2 * (n - t), 0), 0) AS v_delayed
    FROM (SELECT count(*) AS n, sum(is_delayed) AS d FROM clean_flights)
)
SELECT
    row_id, is_delayed,
    if(place <= if(is_delayed = 1, t_delayed, t - t_delayed), 'test', 'train') AS split,
    split = 'train'
        AND place <= if(is_delayed = 1, t_delayed + v_delayed, t - t_delayed + v - v_delayed)
        AS is_validation
FROM draw_order, sizes
