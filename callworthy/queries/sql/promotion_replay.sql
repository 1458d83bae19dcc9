WITH RECURSIVE candidates AS (
    SELECT gate.training_id, run_id, gate.registry_name, roc_auc,
           row_number() OVER (PARTITION BY gate.registry_name ORDER BY started_at, run_id) AS turn
    FROM ${promotion_gate} gate JOIN model_runs USING (run_id)
), replay AS (
    SELECT *, NULL::BIGINT AS champion_run_id, 0::DOUBLE AS champion_roc_auc FROM candidates WHERE turn = 1
    UNION ALL
    SELECT next.*,
           if(last.roc_auc >= last.champion_roc_auc - 1e-2, last.run_id, last.champion_run_id),
           if(last.roc_auc >= last.champion_roc_auc - 1e-2, last.roc_auc, last.champion_roc_auc)
    FROM replay last JOIN candidates next ON next.registry_name = last.registry_name AND next.turn = last.turn + 1
)
SELECT * EXCLUDE (turn), coalesce(roc_auc >= champion_roc_auc - 1e-2, false) AS promoted FROM replay
