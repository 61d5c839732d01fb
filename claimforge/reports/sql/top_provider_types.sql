SELECT provider_type, sum(paid)::VARCHAR::DOUBLE AS total_payment
FROM provider_claims
GROUP BY provider_type
ORDER BY sum(paid) DESC NULLS LAST, provider_type NULLS LAST
LIMIT 10
