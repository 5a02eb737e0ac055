-- Features ranked by their share of outliers.
SELECT
    feature, count(*) AS n_values, q1, q3, lower_bound, upper_bound,
    count(*) FILTER (side <> 0) AS n_outliers,
    n_outliers / n_values AS fraction,
    row_number() OVER (ORDER BY fraction DESC, "position")::INT AS outlier_rank
FROM fenced_values
GROUP BY feature, "position", q1, q3, lower_bound, upper_bound
