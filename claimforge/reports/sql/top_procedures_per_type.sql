SELECT
    provider_type,
    hcpcs_code,
    row_number() OVER (PARTITION BY provider_type ORDER BY sum(paid) DESC, hcpcs_code)::INT
        AS rank_no,
    sum(paid)::VARCHAR::DOUBLE AS total_payment,
    total_payment / nullif(sum(sum(paid)) OVER (PARTITION BY provider_type), 0)::DOUBLE
        AS type_share
FROM provider_claims
WHERE hcpcs_code IS NOT NULL AND paid IS NOT NULL
GROUP BY provider_type, hcpcs_code
QUALIFY rank_no <= 10
