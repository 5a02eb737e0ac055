-- Every request with its errors or its score.
SELECT request_id, errors, probability, risk_band, advice, expected_minutes
FROM validate_itineraries LEFT JOIN score_itineraries USING (request_id)
