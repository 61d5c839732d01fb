WITH sightings AS (
    SELECT *, [address, city, state, provider_type] AS tracked
    FROM revisions
    WHERE is_valid AND provider_id IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY provider_id, published_at)
),
starts AS (
    FROM sightings
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY provider_id ORDER BY published_at)
)
SELECT
    provider_id,
    (row_number() OVER life)::INT AS version_no,
    address,
    city,
    state,
    provider_type,
    published_at AS valid_from,
    lead(published_at) OVER life AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY provider_id ORDER BY published_at)
