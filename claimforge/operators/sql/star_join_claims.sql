SELECT
    provider_id, provider_name, state, provider_type, hcpcs_code, codes.hcpcs_desc,
    codes.drug_indicator, total_services, total_medicare_payment
FROM provider_claims LEFT JOIN codes USING (hcpcs_code)
