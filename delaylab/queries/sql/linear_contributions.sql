-- The five strongest terms of each request.
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY abs(contribution) DESC, term_id DESC)::INT
        AS contribution_rank,
    term_name, contribution,
    if(contribution > 0, 'increases', 'decreases') AS direction
FROM term_contributions
WHERE term_kind <> 'intercept'
QUALIFY contribution_rank <= 5
