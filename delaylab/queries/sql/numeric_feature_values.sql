-- Each numeric feature of each processed flight, nulls included.
SELECT
    row_id,
    unnest(range(1, 15))::INT AS "position",
    unnest(['dep_hour', 'month', 'day_of_week', 'distance', 'dep_hour_sin', 'dep_hour_cos',
            'w_tmax', 'w_tmin', 'w_prcp', 'w_wspd', 'dw_tmax', 'dw_tmin', 'dw_prcp', 'dw_wspd']) AS feature,
    unnest([dep_hour, "month", day_of_week, distance, dep_hour_sin, dep_hour_cos,
            w_tmax, w_tmin, w_prcp, w_wspd, dw_tmax, dw_tmin, dw_prcp, dw_wspd]) AS x
FROM build_processed_flights
