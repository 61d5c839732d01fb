WITH refreshes AS (
    SELECT
        experiment,
        refresh_id,
        min(started_at) AS started_at,
        count(*) AS run_count,
        count(*) FILTER (run_status <> 'FINISHED') AS unfinished_runs,
        count(*) FILTER (run_status = 'FINISHED' AND lacks_results) AS runs_lacking_results,
        coalesce(list(model) FILTER (run_status = 'FINISHED' AND NOT lacks_results), []) AS whole
    FROM (SELECT *, model_path IS NULL OR r2 + rmse + mae IS NULL AS lacks_results FROM scored_runs)
    GROUP BY experiment, refresh_id
)
SELECT
    * EXCLUDE (whole),
    concat_ws(
        ',',
        if('linear_regression' IN whole, NULL, 'linear_regression'),
        if('random_forest' IN whole, NULL, 'random_forest'),
        if('gradient_boosting' IN whole, NULL, 'gradient_boosting')
    ) AS missing_models,
    missing_models = '' AS is_complete
FROM refreshes
