WITH cells AS (
    SELECT 'provider' AS dimension, provider_id::VARCHAR AS key_value, attribute, content
    FROM claims UNPIVOT INCLUDE NULLS (content FOR attribute IN (
        provider_name, first_name, credentials, entity_code, address, city, state, provider_type
    ))
    UNION ALL
    SELECT 'procedure', hcpcs_code, attribute, content
    FROM claims UNPIVOT INCLUDE NULLS (
        content FOR attribute IN (hcpcs_desc, drug_indicator, place_of_service)
    )
),
counted AS (SELECT *, count(*) AS n FROM cells WHERE key_value IS NOT NULL GROUP BY ALL)
SELECT
    dimension,
    key_value,
    attribute,
    count(*) AS value_count,
    sum(n)::BIGINT AS row_count,
    first(content ORDER BY n DESC, content NULLS FIRST) AS commonest_value,
    max(n) AS commonest_rows
FROM counted
GROUP BY dimension, key_value, attribute
HAVING value_count > 1
