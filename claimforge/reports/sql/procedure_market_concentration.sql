WITH shares AS (
    SELECT
        state,
        hcpcs_code,
        sum(total_services) AS services,
        services / sum(services) OVER (PARTITION BY state, hcpcs_code) AS part
    FROM claims
    WHERE provider_id IS NOT NULL AND hcpcs_code IS NOT NULL AND state IS NOT NULL
    GROUP BY state, hcpcs_code, provider_id
)
SELECT
    state,
    hcpcs_code,
    count(*) AS provider_count,
    sum(services) AS total_services,
    max(part) AS top_share,
    sum(part * part) AS concentration
FROM shares
GROUP BY state, hcpcs_code
