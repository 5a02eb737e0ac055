-- The non-empty lines of the flight files, numbered from 1 and cut into unquoted cells.
SELECT
    file_path,
    line_no,
    [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
     FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT
            file_path,
            [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
             IF line <> ''] AS lines
        FROM flight_csv_files
    )
)
