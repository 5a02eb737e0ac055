-- The features of each valid request as maps from name to value.
SELECT
    request_id,
    MAP {
        'dep_hour': dep_hour, 'month': "month", 'day_of_week': day_of_week, 'distance': distance,
        'dep_hour_sin': dep_hour_sin, 'dep_hour_cos': dep_hour_cos, 'w_tmax': w_tmax,
        'w_tmin': w_tmin, 'w_prcp': w_prcp, 'w_wspd': w_wspd, 'dw_tmax': dw_tmax,
        'dw_tmin': dw_tmin, 'dw_prcp': dw_prcp, 'dw_wspd': dw_wspd
    } AS numbers,
    MAP {'op_carrier': op_carrier, 'origin': origin, 'dest': dest} AS codes
FROM itinerary_features
