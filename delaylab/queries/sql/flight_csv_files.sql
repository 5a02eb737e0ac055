-- The landed files that hold flights.
SELECT * FROM flight_files
WHERE file_path LIKE '%.csv' AND lower(split_part(file_path, '/', -1)) NOT LIKE 'readme%'
