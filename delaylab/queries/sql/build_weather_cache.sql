-- The weather of the airport days that flights need.
SELECT DISTINCT leg, airport, fl_date, e.station_id, tmax, tmin, prcp, wspd
FROM flight_ends e JOIN first_readings r ON r.station_id = e.station_id AND obs_date = fl_date
