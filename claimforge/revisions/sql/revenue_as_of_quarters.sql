WITH quarters AS (
    SELECT DISTINCT date_trunc('quarter', published_utc)::DATE AS quarter_start FROM revisions
),
applied AS (
    FROM quarters JOIN keyed_revisions ON published_utc < quarter_start + INTERVAL 3 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY quarter_start, provider_id, hcpcs_code, place_of_service
        ORDER BY published_at DESC, revision_id DESC
    ) = 1
),
snapshots AS (
    SELECT quarter_start, state, paid FROM applied WHERE is_valid
    UNION ALL
    SELECT quarter_start, state, paid
    FROM (SELECT *, unnest((SELECT list(quarter_start) FROM quarters)) AS quarter_start FROM claims)
    ANTI JOIN applied USING (quarter_start, provider_id, hcpcs_code, place_of_service)
)
SELECT
    quarter_start,
    state,
    count(*) AS claim_rows,
    coalesce(sum(paid), 0)::VARCHAR::DOUBLE AS total_payment
FROM snapshots
GROUP BY quarter_start, state
