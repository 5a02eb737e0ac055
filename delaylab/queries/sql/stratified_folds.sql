-- Train rows dealt into three folds.
SELECT
    row_id, is_delayed,
    ((row_number() OVER (PARTITION BY is_delayed ORDER BY place) - 1) % 3)::INT AS fold
FROM draw_order JOIN stratified_split USING (row_id, is_delayed)
WHERE split = 'train'
