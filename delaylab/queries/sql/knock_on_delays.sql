-- The delay rate per hour and state of the previous leg.
SELECT
    floor(dep_hour)::INT AS dep_h,
    CASE was_delayed WHEN 1 THEN 'delayed' WHEN 0 THEN 'on_time' ELSE 'none' END AS previous_leg,
    count(*) AS n_flights,
    avg(is_delayed) AS delay_rate
FROM aircraft_legs GROUP BY ALL
