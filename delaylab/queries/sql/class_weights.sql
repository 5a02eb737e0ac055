-- The balancing weight of each class of train rows.
SELECT is_delayed, count(*) AS n_rows, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
FROM stratified_split WHERE split = 'train' GROUP BY 1
