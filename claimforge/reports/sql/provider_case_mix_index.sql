WITH rated AS (
    SELECT
        *,
        sum(total_services * avg_medicare_payment) OVER peers / sum(total_services) OVER peers
            AS rate
    FROM claims
    WHERE provider_id IS NOT NULL AND hcpcs_code IS NOT NULL AND avg_medicare_payment > 0
    WINDOW peers AS (PARTITION BY hcpcs_code, place_of_service)
)
SELECT
    provider_id,
    count(*) AS claim_rows,
    sum(total_services * avg_medicare_payment) AS actual_payment,
    sum(total_services * rate) AS expected_payment,
    actual_payment / expected_payment AS payment_index
FROM rated
GROUP BY provider_id
