-- Boxes and whiskers.
SELECT
    feature, q1, "median", q3,
    least(min(x) FILTER (side = 0), q1) AS whisker_low,
    greatest(max(x) FILTER (side = 0), q3) AS whisker_high,
    count(*) FILTER (side < 0) AS n_below,
    count(*) FILTER (side > 0) AS n_above
FROM fenced_values GROUP BY 1, 2, 3, 4
