SELECT state, count(*) AS claim_rows, coalesce(sum(paid), 0)::VARCHAR::DOUBLE AS total_payment
FROM revised_claims
GROUP BY state
