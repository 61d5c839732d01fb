SELECT hcpcs_cd AS hcpcs_code, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_claims
WHERE hcpcs_cd IS NOT NULL
GROUP BY hcpcs_cd
QUALIFY approx_rows >= 0.005 * total_rows
