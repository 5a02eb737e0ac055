-- How far the inputs of the requests of each weather mode lie from the train flights.
WITH asked AS (
    SELECT f.* EXCLUDE request_id, weather_mode, false AS is_train
    FROM itinerary_features f JOIN validate_itineraries USING (request_id)
),
sides AS (
    FROM asked
    UNION ALL BY NAME
    SELECT COLUMNS('^(dep_hour.*|month|day_of_week|distance|d?w_.*|op_carrier|origin|dest)$'),
        weather_mode, true AS is_train
    FROM build_processed_flights JOIN stratified_split USING (row_id), (SELECT DISTINCT weather_mode FROM asked)
    WHERE split = 'train'
),
cells AS (
    SELECT *, feature IN ('op_carrier', 'origin', 'dest') AS is_code
    FROM (SELECT weather_mode, is_train, COLUMNS(* EXCLUDE (weather_mode, is_train))::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (weather_mode, is_train))))
),
totals AS (
    SELECT
        weather_mode, feature,
        count(cell) FILTER (is_train) AS n_train,
        count(cell) FILTER (NOT is_train) AS n_requests,
        avg((cell IS NULL)::INT) FILTER (is_train) AS train_missing_rate,
        avg((cell IS NULL)::INT) FILTER (NOT is_train) AS request_missing_rate
    FROM cells GROUP BY 1, 2
),
counted AS (
    SELECT
        weather_mode, feature, is_code,
        if(is_code, cell, NULL) AS code, if(is_code, NULL, round(cell::DOUBLE, 9) + 0) AS number,
        count(*) FILTER (is_train) AS trained, count(*) FILTER (NOT is_train) AS requested
    FROM cells WHERE cell IS NOT NULL GROUP BY ALL
),
summed AS (
    SELECT *, sum(trained) OVER upwards AS trained_so_far, sum(requested) OVER upwards AS requested_so_far
    FROM counted JOIN totals USING (weather_mode, feature)
    WHERE n_train > 0 AND n_requests > 0
    WINDOW upwards AS (PARTITION BY weather_mode, feature ORDER BY number)
),
distances AS (
    SELECT
        weather_mode, feature,
        if(is_code, sum(abs(trained / n_train - requested / n_requests)) / 2,
            max(abs(trained_so_far / n_train - requested_so_far / n_requests))) AS drift,
        sum(if(trained = 0 AND (is_code OR trained_so_far IN (0, n_train)), requested, 0))::BIGINT AS n_unseen
    FROM summed GROUP BY 1, 2, is_code
)
FROM totals LEFT JOIN distances USING (weather_mode, feature)
