SELECT
    state,
    count(DISTINCT provider_id) AS provider_count,
    sum(paid)::VARCHAR::DOUBLE AS total_payment,
    sum(paid) FILTER (standard IS NOT NULL)::DOUBLE
        / nullif(sum(standard) FILTER (paid IS NOT NULL), 0)::DOUBLE AS payment_index
FROM (
    SELECT
        *,
        round((total_services * avg_standardized_amount)::VARCHAR::DECIMAL(38, 20), 2) AS standard
    FROM provider_claims
)
GROUP BY state
