WITH usable AS (
    SELECT
        *,
        first(refresh_id) OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id DESC)
            AS latest_refresh,
        count(*) OVER (PARTITION BY experiment) AS usable_runs
    FROM scored_runs
    WHERE run_status = 'FINISHED' AND model_path IS NOT NULL AND r2 IS NOT NULL
),
champions AS (
    FROM usable
    WHERE refresh_id = latest_refresh
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY r2 DESC, run_id DESC) = 1
)
SELECT
    experiment, run_count, coalesce(usable_runs, 0) AS usable_runs, refresh_id, run_id, model,
    model_path, r2
FROM (SELECT experiment, count(*) AS run_count FROM model_runs GROUP BY experiment)
LEFT JOIN champions USING (experiment)
