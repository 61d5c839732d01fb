SELECT
    hcpcs_code,
    row_number() OVER (ORDER BY sum(paid) DESC NULLS LAST, hcpcs_code)::INT AS rank_no,
    codes.hcpcs_desc,
    codes.drug_indicator,
    count(DISTINCT provider_id) AS provider_count,
    sum(total_services) AS total_services,
    sum(paid)::VARCHAR::DOUBLE AS total_payment
FROM claims JOIN codes USING (hcpcs_code)
GROUP BY hcpcs_code, codes.hcpcs_desc, codes.drug_indicator
QUALIFY rank_no <= 10
