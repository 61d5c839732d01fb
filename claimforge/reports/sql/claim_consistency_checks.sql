WITH outcomes AS (
    SELECT
        provider_type,
        avg_medicare_payment >= 0 AS payment_not_negative,
        avg_medicare_payment <= avg_medicare_allowed AS payment_within_allowed,
        avg_medicare_allowed <= avg_submitted_charge AS allowed_within_charge,
        total_beneficiaries <= total_bene_day_services AS patients_within_days,
        total_bene_day_services <= total_services AS days_within_services,
        regexp_full_match(hcpcs_code, '[0-9A-Z]{5}') AS code_well_formed
    FROM claims
)
SELECT
    provider_type,
    rule_name,
    count(*) FILTER (passed) AS passed_rows,
    count(*) FILTER (NOT passed) AS failed_rows,
    count(*) FILTER (passed IS NULL) AS unknown_rows
FROM outcomes UNPIVOT INCLUDE NULLS (passed FOR rule_name IN (COLUMNS(* EXCLUDE provider_type)))
GROUP BY provider_type, rule_name
