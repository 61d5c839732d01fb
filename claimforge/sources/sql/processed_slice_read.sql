SELECT * REPLACE (nullif(provider_type, '') AS provider_type)
FROM wide_claims
WHERE state = (
    SELECT state FROM claims WHERE state <> '' GROUP BY state ORDER BY count(*) DESC, state LIMIT 1
)
