-- Processed flights with the kind of weather at each end.
SELECT
    *,
    CASE WHEN w_prcp IS NULL THEN 'unknown' WHEN w_prcp <= 0 THEN 'dry'
         WHEN w_tmax <= 0 THEN 'snow' ELSE 'rain' END AS origin_regime,
    CASE WHEN dw_prcp IS NULL THEN 'unknown' WHEN dw_prcp <= 0 THEN 'dry'
         WHEN dw_tmax <= 0 THEN 'snow' ELSE 'rain' END AS dest_regime
FROM build_processed_flights
