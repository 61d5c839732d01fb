WITH scored AS (
    SELECT *, intercept + coef_services * x + coef_beneficiaries * y + coef_charge * z - label AS e
    FROM examples JOIN linear_fits ON scope = 'all'
    WHERE is_test
)
SELECT
    provider_type,
    count(*) AS test_rows,
    avg(e) AS bias,
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    if(min(label) < max(label), 1 - avg(e * e) / var_pop(label), NULL) AS r2
FROM scored
GROUP BY provider_type
