WITH compared AS (
    SELECT
        file_id,
        len(names)::INT AS column_count,
        list_filter(spellings, lambda s: s NOT IN names) AS missing,
        list_filter(names, lambda n: n NOT IN spellings) AS extra,
        list_filter(names, lambda n: n IN spellings) <> list_filter(spellings, lambda s: s IN names)
            AS is_reordered
    FROM (SELECT *, (FROM declared) AS spellings FROM csv_headers)
)
SELECT
    file_id,
    column_count,
    (SELECT count(*) FROM csv_data WHERE csv_data.file_id = compared.file_id) AS data_lines,
    array_to_string(list_sort(missing), ',') AS missing_columns,
    array_to_string(list_sort(extra), ',') AS extra_columns,
    is_reordered,
    len(missing) = 0 AS is_complete
FROM compared
