-- Airports ranked by the delay rate of their departures.
SELECT
    *,
    if(n_departures > 0, rank() OVER (ORDER BY departure_delay_rate DESC NULLS LAST), NULL)::INT
        AS delay_rank
FROM (
    SELECT
        airport, airport_name,
        count(*) FILTER (leg = 'origin') AS n_departures,
        avg(is_delayed) FILTER (leg = 'origin') AS departure_delay_rate,
        count(*) FILTER (leg = 'dest') AS n_arrivals,
        avg(is_delayed) FILTER (leg = 'dest') AS arrival_delay_rate
    FROM flight_ends GROUP BY ALL
)
