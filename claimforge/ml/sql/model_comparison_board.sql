SELECT
    run_id, refresh_id, experiment, model, r2, rmse, mae,
    round(r2::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR AS r2_text,
    round(rmse::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR AS rmse_text,
    round(mae::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR AS mae_text,
    r2 IS NOT NULL AND row_number() OVER (
        PARTITION BY refresh_id ORDER BY r2 DESC NULLS LAST, run_id DESC
    ) = 1 AS is_best
FROM scored_runs
WHERE run_status = 'FINISHED'
