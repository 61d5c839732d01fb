SELECT
    ['type_state', 'type', 'state', 'all'][grouping(provider_type, state) + 1] AS grain,
    provider_type,
    state,
    count(*) AS claim_rows,
    count(DISTINCT provider_id) AS provider_count,
    count(DISTINCT hcpcs_code) AS procedure_count,
    sum(paid)::VARCHAR::DOUBLE AS total_payment
FROM provider_claims
GROUP BY CUBE (provider_type, state)
HAVING count(*) > 0
