-- Flight number and aircraft of each raw row; null where missing or empty.
SELECT row_id, landed_at, CASE WHEN COLUMNS('_num') NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN')
    THEN nullif(nullif(
        regexp_replace(COLUMNS('_num'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), 'nan'), '') END
FROM flights
