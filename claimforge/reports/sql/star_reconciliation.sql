WITH stages AS (
    SELECT unnest(['raw', 'fact', 'rejected', 'reported', 'unmatched', 'examples']) AS stage
),
members AS (
    SELECT 'raw' AS stage, * FROM extract_rows
    UNION ALL SELECT if(is_valid, 'fact', 'rejected'), * FROM extract_rows
    UNION ALL SELECT 'reported', * FROM claims SEMI JOIN providers USING (provider_id)
    UNION ALL SELECT 'unmatched', * FROM claims ANTI JOIN providers USING (provider_id)
    UNION ALL SELECT 'examples', * FROM claims WHERE avg_medicare_payment > 0
)
SELECT
    stage,
    count(is_valid) AS row_count,
    count(DISTINCT provider_id) AS provider_count,
    count(DISTINCT hcpcs_code) AS procedure_count,
    coalesce(sum(paid), 0)::VARCHAR::DOUBLE AS total_payment
FROM stages LEFT JOIN members USING (stage)
GROUP BY stage
