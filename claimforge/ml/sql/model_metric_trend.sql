SELECT
    run_id,
    experiment,
    model,
    started_at,
    (row_number() OVER series)::INT AS run_no,
    r2,
    lag(r2) OVER series AS previous_r2,
    max(r2) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_r2,
    coalesce(r2 < previous_r2, false) AS is_worse
FROM scored_runs
WHERE run_status = 'FINISHED' AND r2 IS NOT NULL
WINDOW series AS (PARTITION BY experiment, model ORDER BY started_at, run_id)
