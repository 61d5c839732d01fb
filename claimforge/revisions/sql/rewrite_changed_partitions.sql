WITH zones AS (
    SELECT provider_type, state, revision_id, false AS is_after FROM claims
    UNION ALL
    SELECT provider_type, state, revision_id, true FROM revised_claims
)
SELECT
    nullif(zones.provider_type, '') AS provider_type,
    nullif(zones.state, '') AS state,
    count(*) FILTER (NOT is_after) AS rows_before,
    rows_before - count(*) FILTER (is_after AND revision_id IS NULL) AS rows_removed,
    count(revision_id) AS rows_added,
    count(*) FILTER (is_after) AS rows_after,
    rows_removed + rows_added > 0 AS is_rewritten
FROM zones
GROUP BY 1, 2
