SELECT
    provider_type,
    count(*) AS claim_rows,
    sum(charged)::VARCHAR::DOUBLE AS total_submitted,
    sum(
        round((total_services * avg_medicare_allowed)::VARCHAR::DECIMAL(38, 20), 2)
    )::VARCHAR::DOUBLE AS total_allowed,
    sum(paid)::VARCHAR::DOUBLE AS total_payment,
    total_payment / nullif(total_submitted, 0) AS paid_share
FROM provider_claims
GROUP BY provider_type
