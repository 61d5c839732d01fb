WITH measures AS (
    SELECT unnest([
        'total_beneficiaries', 'total_services', 'total_bene_day_services', 'avg_submitted_charge',
        'avg_medicare_allowed', 'avg_medicare_payment', 'avg_standardized_amount'
    ]) AS measure
),
cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS('^(total|avg)_')::DOUBLE FROM claims)
    UNPIVOT (v FOR measure IN (COLUMNS(* EXCLUDE row_no)))
),
observed AS (
    SELECT
        a.measure AS measure_a,
        b.measure AS measure_b,
        count(*) AS pair_rows,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.measure < b.measure
    GROUP BY ALL
)
SELECT
    a.measure AS measure_a, b.measure AS measure_b, coalesce(pair_rows, 0) AS pair_rows, correlation
FROM measures AS a
JOIN measures AS b ON a.measure < b.measure
LEFT JOIN observed ON observed.measure_a = a.measure AND observed.measure_b = b.measure
