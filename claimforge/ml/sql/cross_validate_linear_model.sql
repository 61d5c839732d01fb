WITH scored AS (
    SELECT *, intercept + coef_services * x + coef_beneficiaries * y + coef_charge * z - label AS e
    FROM examples JOIN linear_fits ON scope = 'fold' AND part = fold::VARCHAR
)
SELECT
    fold,
    train_rows,
    count(*) AS test_rows,
    if(min(label) < max(label), 1 - avg(e * e) / var_pop(label), NULL) AS r2,
    sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae
FROM scored
GROUP BY fold, train_rows
