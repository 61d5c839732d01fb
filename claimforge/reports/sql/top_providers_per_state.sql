SELECT
    provider_id,
    state,
    row_number() OVER (PARTITION BY state ORDER BY sum(paid) DESC NULLS LAST, provider_id)::INT
        AS rank_no,
    provider_name,
    provider_type,
    sum(paid)::VARCHAR::DOUBLE AS total_payment
FROM provider_claims
GROUP BY provider_id, state, provider_name, provider_type
QUALIFY rank_no <= 10
