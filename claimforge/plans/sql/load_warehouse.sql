SELECT
    'fact_claims' AS table_name,
    count(*) AS row_count,
    12 AS column_count,
    count(*) FILTER (provider_id IS NULL OR hcpcs_code IS NULL) AS null_key_rows,
    sum(paid)::VARCHAR::DOUBLE AS total_payment
FROM claims
UNION ALL
SELECT 'dim_provider', count(*), 9, count(*) - count(provider_id), NULL FROM providers
UNION ALL
SELECT 'dim_procedure', count(*), 4, count(*) - count(hcpcs_code), NULL FROM codes
