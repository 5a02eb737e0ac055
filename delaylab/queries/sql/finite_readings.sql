-- Station readings with NaN and infinities as null.
SELECT
    station_id, obs_date, reading_id, received_at,
    CASE WHEN isfinite(COLUMNS('tmax|tmin|prcp|wspd')) THEN COLUMNS('tmax|tmin|prcp|wspd') END
FROM station_daily
