-- Both ends of every clean flight, with the airport and station that each matches.
SELECT row_id, leg, airport, fl_date, is_delayed, airport_id, airport_name, station_id
FROM (SELECT *, unnest(['origin', 'dest']) AS leg, unnest([origin, dest]) AS airport FROM clean_flights)
LEFT JOIN feed_airports ON iata_code = airport
LEFT JOIN nearest_station USING (airport_id)
