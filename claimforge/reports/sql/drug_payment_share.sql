SELECT
    provider_type,
    coalesce(sum(paid), 0)::VARCHAR::DOUBLE AS total_payment,
    coalesce(sum(paid) FILTER (codes.drug_indicator = 'Y'), 0)::VARCHAR::DOUBLE AS drug_payment,
    drug_payment / nullif(total_payment, 0) AS drug_share
FROM provider_claims LEFT JOIN codes USING (hcpcs_code)
GROUP BY provider_type
