WITH originals AS (
    SELECT provider_id, hcpcs_code, place_of_service, coalesce(sum(paid), 0) AS original
    FROM claims
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        if(is_valid, coalesce(paid, 0), 0) AS after,
        coalesce(lag(after) OVER claim, original, 0) AS before,
        coalesce(lag(is_valid) OVER claim, original IS NOT NULL) AS was_valid
    FROM keyed_revisions LEFT JOIN originals USING (provider_id, hcpcs_code, place_of_service)
    WINDOW claim AS (
        PARTITION BY provider_id, hcpcs_code, place_of_service ORDER BY published_at, revision_id
    )
)
SELECT
    revision_id, published_at, provider_id, hcpcs_code, place_of_service,
    if(is_valid, if(was_valid, 'update', 'insert'), if(was_valid, 'delete', 'none')) AS change_kind,
    before::VARCHAR::DOUBLE AS payment_before,
    after::VARCHAR::DOUBLE AS payment_after
FROM steps
