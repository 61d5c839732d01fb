SELECT
    provider_id, hcpcs_code, place_of_service, total_services, avg_submitted_charge,
    avg_medicare_payment, total_submitted_charge, total_medicare_payment, payment_ratio, is_valid
FROM extract_rows
