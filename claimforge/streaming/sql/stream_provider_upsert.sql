WITH newest AS (
    SELECT
        provider_id, provider_name, first_name, credentials, entity_code, address, city, state,
        provider_type, revision_id
    FROM revisions
    WHERE is_valid AND provider_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY published_at DESC, revision_id DESC
    ) = 1
)
FROM newest
UNION ALL BY NAME
FROM providers ANTI JOIN newest USING (provider_id) WHERE provider_id IS NOT NULL
