WITH types AS (
    SELECT *
    FROM (SELECT replace(lower(typeof(first(COLUMNS(*)))), 'varchar', 'string') FROM raw_claims)
    UNPIVOT (data_type FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_claims)
    UNPIVOT (content FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT
        *,
        if(data_type = 'string', content, NULL) AS text,
        if(data_type = 'string', NULL, content)::DOUBLE AS number
    FROM types LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    list_position((SELECT list_transform(spellings, lambda s: lower(s)) FROM declared), column_name)
        AS ordinal,
    data_type,
    true AS is_nullable,
    (SELECT count(*) FROM raw_claims) AS row_count,
    28 AS column_count,
    (SELECT count(*) FROM raw_claims) - count(content) AS null_count,
    count(content) AS value_count,
    avg(number) AS mean,
    stddev_samp(number) AS stddev,
    min(number) AS min_number,
    max(number) AS max_number,
    min(text) AS min_text,
    max(text) AS max_text
FROM typed
GROUP BY column_name, data_type
