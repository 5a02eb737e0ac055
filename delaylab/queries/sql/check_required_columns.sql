-- Each landed file with the required columns that it lacks.
SELECT
    file_path,
    CASE WHEN missing_columns IS NULL THEN 'skipped' WHEN names IS NULL THEN 'empty'
         WHEN len(missing_columns) = 0 THEN 'complete' ELSE 'incomplete' END AS status,
    missing_columns
FROM (
    SELECT
        file_path,
        names,
        CASE WHEN file_path IN (SELECT file_path FROM flight_csv_files) THEN
            [name FOR name IN ['FL_DATE', 'OP_CARRIER', 'ORIGIN', 'DEST', 'CRS_DEP_TIME',
                               'ARR_DELAY', 'CANCELLED', 'DIVERTED', 'DISTANCE']
             IF NOT list_contains(coalesce(names, []), name)]
        END AS missing_columns
    FROM flight_files
    LEFT JOIN (SELECT file_path, list(column_name) AS names FROM normalize_file_headers GROUP BY 1)
        USING (file_path)
)
