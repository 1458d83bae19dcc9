WITH champions AS (
    SELECT registry_name, run_id AS champion_run_id, nullif(metrics.roc_auc, 'NaN') AS bar
    FROM model_runs
    WHERE run_alias = 'champion'
    QUALIFY row_number() OVER (PARTITION BY registry_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT training_id, run_id, registry_name, model_name, nullif(metrics.roc_auc, 'NaN') AS roc_auc,
       champion_run_id, coalesce(bar, 0) AS champion_roc_auc,
       coalesce(roc_auc >= champion_roc_auc - 1e-2, false) AS passed
FROM model_runs
SEMI JOIN (FROM ${run_leaderboard} WHERE run_rank = 1) USING (run_id)
LEFT JOIN champions USING (registry_name)
