-- The airport list with impossible coordinates as null and a tidied code.
SELECT
    airport_id, airport_name, iso_country, iata_code,
    upper(regexp_replace(iata_code, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS code,
    CASE WHEN latitude_deg BETWEEN -90 AND 90 THEN latitude_deg END AS lat,
    CASE WHEN longitude_deg BETWEEN -180 AND 180 THEN longitude_deg END AS lon
FROM airports
