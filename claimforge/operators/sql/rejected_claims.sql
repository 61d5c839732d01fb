SELECT
    provider_id, hcpcs_code, place_of_service, total_beneficiaries, total_services,
    avg_submitted_charge,
    concat_ws(
        ',',
        CASE
            WHEN avg_submitted_charge IS NULL THEN 'charge_null'
            WHEN avg_submitted_charge <= 0 THEN 'charge_not_positive'
        END,
        CASE
            WHEN total_services IS NULL THEN 'services_null'
            WHEN total_services <= 0 THEN 'services_not_positive'
        END,
        CASE
            WHEN total_beneficiaries IS NULL THEN 'beneficiaries_null'
            WHEN total_beneficiaries < 11 THEN 'beneficiaries_below_11'
        END
    ) AS reasons
FROM extract_rows
WHERE NOT is_valid
