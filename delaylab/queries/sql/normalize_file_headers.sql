-- Each header cell with its column name. Per target, the best-ranked leftmost alias wins.
WITH tidy AS (
    SELECT *, regexp_replace(
        regexp_replace(raw_name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'),
        '[\pZ\t-\r\x{85}]+', '_', 'g') AS name
    FROM (
        SELECT file_path, generate_subscripts(cells, 1)::INT AS "position", unnest(cells) AS raw_name
        FROM file_lines WHERE line_no = 1
    )
),
aliases(precedence, alias, target) AS (VALUES
    (1, 'flightdate', 'FL_DATE'), (1, 'reporting_airline', 'OP_CARRIER'),
    (2, 'iata_code_reporting_airline', 'OP_CARRIER'), (3, 'iata_code_marketing_airline', 'OP_CARRIER'),
    (1, 'crsdeptime', 'CRS_DEP_TIME'), (1, 'arrdelay', 'ARR_DELAY'), (1, 'origin', 'ORIGIN'),
    (1, 'dest', 'DEST'), (1, 'cancelled', 'CANCELLED'), (1, 'diverted', 'DIVERTED'),
    (1, 'distance', 'DISTANCE')
)
SELECT
    file_path, "position", raw_name,
    CASE WHEN row_number() OVER (PARTITION BY file_path, target ORDER BY precedence, "position") = 1
          AND NOT list_contains(list(name) OVER (PARTITION BY file_path), target)
         THEN target ELSE name END AS column_name
FROM tidy LEFT JOIN aliases ON lower(name) = alias
