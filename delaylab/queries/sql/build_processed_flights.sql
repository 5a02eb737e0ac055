-- Clean flights with coordinates and weather at both ends.
SELECT
    f.*, origin_lat, origin_lon, dest_lat, dest_lon,
    o.tmax AS w_tmax, o.tmin AS w_tmin, o.prcp AS w_prcp, o.wspd AS w_wspd,
    d.tmax AS dw_tmax, d.tmin AS dw_tmin, d.prcp AS dw_prcp, d.wspd AS dw_wspd
FROM clean_flights f
JOIN attach_airport_coords USING (row_id)
LEFT JOIN build_weather_cache o ON o.leg = 'origin' AND o.airport = f.origin AND o.fl_date = f.fl_date
LEFT JOIN build_weather_cache d ON d.leg = 'dest' AND d.airport = f.dest AND d.fl_date = f.fl_date
