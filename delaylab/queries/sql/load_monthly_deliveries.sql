-- Clean flights and their deliveries per flight month.
SELECT
    year(c.fl_date)::INT AS "year", "month",
    count(*) AS n_flights,
    sum(is_delayed)::BIGINT AS n_delayed,
    count(DISTINCT source_file) AS n_files,
    max(landed_at) AS last_landed_at
FROM clean_flights c JOIN flights USING (row_id)
GROUP BY 1, 2
