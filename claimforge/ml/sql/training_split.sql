SELECT
    provider_id, hcpcs_code, total_services, total_beneficiaries, avg_submitted_charge,
    avg_medicare_payment, is_test
FROM examples
