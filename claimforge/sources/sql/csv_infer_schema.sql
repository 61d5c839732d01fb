WITH header_columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS column_name
    FROM csv_headers
),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS ordinal, nullif(unnest(fields), '') AS v
    FROM csv_data
    WHERE len(fields) = len(names)
)
SELECT
    file_id,
    ordinal,
    column_name,
    CASE
        WHEN bool_and(regexp_full_match(v, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(v) AS value_count,
    inferred_type <> 'string' AND bool_or(regexp_matches(v, '^0[0-9]')) AS loses_zeros
FROM header_columns LEFT JOIN cells USING (file_id, ordinal)
GROUP BY file_id, ordinal, column_name
