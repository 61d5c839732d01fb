SELECT
    part AS provider_type,
    train_rows,
    count(label) AS test_rows,
    intercept,
    coef_services,
    coef_beneficiaries,
    coef_charge,
    sqrt(avg(
        (intercept + coef_services * x + coef_beneficiaries * y + coef_charge * z - label) ** 2
    )) AS rmse
FROM linear_fits LEFT JOIN examples ON is_test AND part IS NOT DISTINCT FROM examples.provider_type
WHERE scope = 'type' AND train_rows >= 30
GROUP BY ALL
