WITH variants AS (
    SELECT
        *,
        count(*) AS copies,
        coalesce(round((tot_srvcs * avg_mdcr_pymt_amt)::VARCHAR::DECIMAL(38, 20), 2), 0) AS paid
    FROM raw_claims
    WHERE avg_sbmtd_chrg > 0 AND tot_srvcs > 0 AND tot_benes >= 11
    GROUP BY ALL
)
SELECT
    rndrng_npi AS provider_id,
    hcpcs_cd AS hcpcs_code,
    place_of_srvc AS place_of_service,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows,
    sum(paid * copies)::VARCHAR::DOUBLE AS total_payment,
    sum(paid * (copies - 1))::VARCHAR::DOUBLE AS copied_payment
FROM variants
WHERE rndrng_npi IS NOT NULL AND hcpcs_cd IS NOT NULL AND place_of_srvc IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
