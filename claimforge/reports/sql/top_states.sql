SELECT state, sum(paid)::VARCHAR::DOUBLE AS total_payment
FROM provider_claims
GROUP BY state
ORDER BY sum(paid) DESC NULLS LAST, state NULLS LAST
LIMIT 10
