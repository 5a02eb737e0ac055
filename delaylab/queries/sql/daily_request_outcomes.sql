-- Requests per day and outcome.
SELECT
    requested_at::DATE AS request_date, outcome,
    count(*) AS n_requests, max(requested_at) AS last_requested_at
FROM (SELECT request_id, unnest(if(is_valid, ['ok'], errors)) AS outcome FROM validate_itineraries)
JOIN distinct_requests USING (request_id)
GROUP BY ALL
