WITH billed AS (
    SELECT provider_id, hcpcs_code, count(*) OVER (PARTITION BY hcpcs_code) AS billers
    FROM claims
    WHERE provider_id IS NOT NULL AND hcpcs_code IS NOT NULL
    GROUP BY provider_id, hcpcs_code
)
SELECT
    a.hcpcs_code AS code_a,
    b.hcpcs_code AS code_b,
    count(*) AS providers_both,
    a.billers AS providers_a,
    b.billers AS providers_b,
    count(*) * (SELECT count(DISTINCT provider_id) FROM billed) / (a.billers * b.billers) AS lift
FROM billed AS a JOIN billed AS b ON a.provider_id = b.provider_id AND a.hcpcs_code < b.hcpcs_code
GROUP BY code_a, code_b, providers_a, providers_b
HAVING providers_both >= 5
