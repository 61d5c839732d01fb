WITH means AS (
    SELECT
        label,
        is_test,
        avg(label) FILTER (NOT is_test) OVER () AS overall_mean,
        coalesce(
            avg(label) FILTER (NOT is_test AND hcpcs_code IS NOT NULL)
                OVER (PARTITION BY hcpcs_code),
            overall_mean
        ) AS procedure_mean,
        coalesce(
            avg(label) FILTER (NOT is_test AND hcpcs_code || place_of_service IS NOT NULL)
                OVER (PARTITION BY hcpcs_code, place_of_service),
            procedure_mean
        ) AS procedure_place_mean
    FROM examples
)
SELECT
    model,
    count(label) AS test_rows,
    if(min(label) < max(label), 1 - avg((guess - label) ** 2) / var_pop(label), NULL) AS r2,
    sqrt(avg((guess - label) ** 2)) AS rmse,
    avg(abs(guess - label)) AS mae
FROM unnest(['overall_mean', 'procedure_mean', 'procedure_place_mean']) AS models(model)
LEFT JOIN (
    FROM means UNPIVOT (guess FOR model IN (overall_mean, procedure_mean, procedure_place_mean))
    WHERE is_test
) USING (model)
GROUP BY model
