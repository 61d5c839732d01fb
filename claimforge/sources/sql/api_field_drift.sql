WITH all_records AS (
    SELECT pull_id, fetched_at, unnest(records) AS record FROM responses WHERE is_good
),
entries AS (
    SELECT
        pull_id,
        fetched_at,
        unnest(json_keys(record)) AS field_name,
        unnest(json_extract_string(record, '$.*')) AS content
    FROM all_records
    UNION ALL BY NAME
    SELECT unnest(spellings) AS field_name FROM declared
)
SELECT
    field_name,
    count(*) > count(pull_id) AS is_expected,
    count(pull_id) AS records_with,
    (SELECT count(*) FROM all_records) - count(pull_id) AS records_without,
    count(pull_id) FILTER (coalesce(content, '') = '') AS blank_values,
    count(DISTINCT pull_id) AS pulls_with,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM entries
GROUP BY field_name
