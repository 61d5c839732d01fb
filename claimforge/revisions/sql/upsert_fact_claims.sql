SELECT
    provider_id, hcpcs_code, place_of_service, total_beneficiaries, total_services,
    total_bene_day_services, avg_submitted_charge, avg_medicare_allowed, avg_medicare_payment,
    avg_standardized_amount, total_submitted_charge, total_medicare_payment, payment_ratio,
    revision_id
FROM revised_claims
