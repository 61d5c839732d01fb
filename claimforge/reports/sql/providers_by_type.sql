SELECT
    provider_type,
    count(*) AS provider_count,
    count(*) FILTER (entity_code = 'I') AS individual_count,
    count(*) FILTER (entity_code = 'O') AS organization_count,
    count(*) / sum(count(*)) OVER () AS provider_share
FROM providers
WHERE provider_id IS NOT NULL
GROUP BY provider_type
