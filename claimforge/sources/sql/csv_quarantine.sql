WITH checked AS (
    SELECT
        *,
        list_filter(names, lambda name, i: fields[i] <> '' AND CASE
            WHEN name IN ('Rndrng_NPI', 'Tot_Benes', 'Tot_Bene_Day_Srvcs')
                THEN NOT regexp_full_match(fields[i], '-?[0-9]{1,18}')
            WHEN name IN (
                'Rndrng_Prvdr_RUCA', 'Tot_Srvcs', 'Avg_Sbmtd_Chrg', 'Avg_Mdcr_Alowd_Amt',
                'Avg_Mdcr_Pymt_Amt', 'Avg_Mdcr_Stdzd_Amt'
            ) THEN NOT regexp_full_match(fields[i], '-?[0-9]{1,18}(\.[0-9]+)?')
        END) AS garbled
    FROM csv_data
)
SELECT
    file_id,
    line_no,
    CASE
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN len(garbled) > 0 THEN 'bad_number'
    END AS reason,
    len(fields)::INT AS field_count,
    if(
        reason = 'bad_number',
        array_to_string(list_sort(list_transform(garbled, lambda name: lower(name))), ','),
        NULL
    ) AS bad_fields,
    line_text
FROM checked
WHERE reason IS NOT NULL
