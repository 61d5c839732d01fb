SELECT
    hcpcs_code,
    count(*) AS claim_rows,
    quantile_cont(avg_submitted_charge, 0.1) AS charge_p10,
    quantile_cont(avg_submitted_charge, 0.5) AS charge_median,
    quantile_cont(avg_submitted_charge, 0.9) AS charge_p90,
    quantile_cont(avg_medicare_payment, 0.5) AS payment_median
FROM claims
WHERE hcpcs_code IS NOT NULL
GROUP BY hcpcs_code
