SELECT
    unnest(['intercept', 'total_services', 'total_beneficiaries', 'avg_submitted_charge']) AS term,
    unnest([intercept, coef_services, coef_beneficiaries, coef_charge]) AS coefficient,
    train_rows
FROM linear_fits
WHERE scope = 'all'
