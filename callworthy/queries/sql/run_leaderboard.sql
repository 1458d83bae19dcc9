SELECT run_id, training_id, model_name, metrics.*,
       row_number() OVER (PARTITION BY training_id ORDER BY metrics.pr_auc DESC, started_at, run_id)::INT AS run_rank
FROM model_runs
WHERE NOT isnan(metrics.pr_auc)
