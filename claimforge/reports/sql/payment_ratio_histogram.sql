SELECT
    provider_type,
    CASE WHEN ratio < 0 THEN -1 WHEN ratio >= 1 THEN 10 ELSE floor(10 * ratio)::INT END AS band,
    count(*) AS claim_rows,
    sum(total_services) AS total_services,
    count(*) / sum(count(*)) OVER (PARTITION BY provider_type) AS row_share
FROM claims
GROUP BY provider_type, band
