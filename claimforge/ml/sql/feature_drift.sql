WITH cells AS (
    SELECT date_trunc('quarter', published_utc)::DATE AS quarter_start, measure, v
    FROM (
        FROM examples
        UNION ALL BY NAME
        FROM revisions WHERE is_valid AND avg_medicare_payment > 0
    )
    UNPIVOT (v FOR measure IN (
        total_services, total_beneficiaries, avg_submitted_charge, avg_medicare_payment
    ))
),
ranked AS (
    SELECT
        measure,
        v,
        row_number() OVER (PARTITION BY measure ORDER BY v) AS place,
        count(*) OVER (PARTITION BY measure) AS n
    FROM cells
    WHERE quarter_start IS NULL
),
edges AS (
    SELECT measure, list(v) AS cuts
    FROM ranked JOIN range(1, 10) AS tenths(k) ON place = ceil(k * n / 10)
    GROUP BY measure
),
counts AS (
    SELECT
        quarter_start,
        measure,
        count(*) AS example_rows,
        histogram(len(list_filter(cuts, lambda cut: cut < v))) AS rows_in
    FROM cells JOIN edges USING (measure)
    GROUP BY ALL
),
shares AS (
    SELECT *, (coalesce(rows_in[bin], 0) + 1) / (example_rows + 10) AS part
    FROM (SELECT *, unnest(range(10)) AS bin FROM counts)
)
SELECT q.quarter_start, measure, q.example_rows, sum((q.part - b.part) * ln(q.part / b.part)) AS psi
FROM shares AS q JOIN shares AS b USING (measure, bin)
WHERE q.quarter_start IS NOT NULL AND b.quarter_start IS NULL
GROUP BY ALL
