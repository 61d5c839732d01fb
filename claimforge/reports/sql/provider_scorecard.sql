WITH main_codes AS (
    SELECT provider_id, hcpcs_code AS main_code
    FROM claims
    WHERE hcpcs_code IS NOT NULL
    GROUP BY provider_id, hcpcs_code
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY coalesce(sum(paid), 0) DESC, hcpcs_code
    ) = 1
)
SELECT
    provider_id,
    provider_name,
    state,
    provider_type,
    count(*) AS claim_rows,
    count(DISTINCT hcpcs_code) AS procedure_count,
    coalesce(sum(paid), 0)::VARCHAR::DOUBLE AS total_payment,
    main_code,
    rank() OVER (PARTITION BY provider_type ORDER BY coalesce(sum(paid), 0) DESC) AS type_rank
FROM provider_claims LEFT JOIN main_codes USING (provider_id)
GROUP BY provider_id, provider_name, state, provider_type, main_code
