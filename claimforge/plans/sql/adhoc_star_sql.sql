SELECT
    providers.state,
    providers.entity_code,
    codes.drug_indicator,
    count(*) AS claim_rows,
    sum(paid)::VARCHAR::DOUBLE AS total_payment
FROM claims JOIN providers USING (provider_id) JOIN codes USING (hcpcs_code)
GROUP BY ALL
