SELECT
    revision_id,
    provider_id,
    hcpcs_code,
    avg_medicare_payment,
    intercept + coef_services * total_services + coef_beneficiaries * total_beneficiaries
        + coef_charge * avg_submitted_charge AS prediction,
    avg_medicare_payment - prediction AS residual
FROM revisions JOIN linear_fits ON scope = 'all'
WHERE is_valid
